"""Operators that look at a whole corpus: near duplicates, components, URL rules, models."""

import random
from collections import defaultdict

import numpy as np
import pytest

from lakeshelf.llm import components, jaccard_join, pseudo_likelihood, toxicity, url_rules
from lakeshelf.llm.components import connected_components
from lakeshelf.llm.ngrams import ngram_sets


def roots(nodes, links):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {node: find(node) for node in nodes}


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, 20])  # in one task, and across tasks
def test_connected_components(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    choose = random.Random(1)
    links = [(choose.randrange(300), choose.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    nodes = {node for a, b in links for node in (a, b) if a != b}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == roots(nodes, [(a, b) for a, b in links if a != b])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def grams(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_documents_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", 5)  # so that clusters of a few documents take several trees
    choose = random.Random(8)
    documents = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "Two  WORDS"), (5, "two other")]
    for _ in range(25):
        words = [f"w{choose.randrange(5000)}" for _ in range(choose.choice([6, 12, 40, 90, 400]))]
        for _ in range(choose.choice([1, 2, 9])):
            words = [w if choose.random() > 0.01 else "new" + w for w in words]
            documents.append((len(documents), " ".join(words)))
            if choose.random() < 0.2:
                documents.append((len(documents), " ".join(words)))
    sets = {doc_id: grams(text, 5) for doc_id, text in documents}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    component = roots(sets, links)
    frame = spark.createDataFrame([(*row, 1, "x") for row in documents], "doc_id long, text string, digest int, keys string")
    found = jaccard_join.similar_documents(frame.repartition(4)).collect()
    assert {(r.doc_id, r.n_ngrams, r.component_id) for r in found} == {(d, len(sets[d]), component[d]) for d in sets}
    assert len(found) == len(documents) and len(links) > 50
    assert jaccard_join.similar_documents(frame.limit(0)).count() == 0


def test_loosely_alike_texts_are_not_compared_in_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", 20)
    compared = []
    links = jaccard_join._tree_links
    monkeypatch.setattr(jaccard_join, "_tree_links", lambda members, *more: compared.append(members.count()) or links(members, *more))
    shared = " ".join(f"common{i}" for i in range(20))
    texts = [shared + " " + " ".join(f"own{n}x{i}" for i in range(20)) for n in range(100)]
    documents = spark.createDataFrame([*enumerate(texts), (100, texts[7] + " end")], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in jaccard_join.similar_documents(documents).collect()}
    assert found == {n: n for n in range(100)} | {100: 7}
    assert sum(compared) < 20


def test_a_group_of_close_texts_makes_about_one_link_for_each(spark, monkeypatch):
    counted = []
    connect = jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: counted.append(links.count()) or connect(links))
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join([*words[:n], f"new{n}", *words[n + 1:]]) for n in range(100)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.component_id for row in jaccard_join.similar_documents(documents).collect()} == {0}
    assert len(texts) <= counted[0] + 1 and max(counted) <= 2 * len(texts)


def test_ngrams_do_not_cross_texts():
    texts = ["a b c d", "", "x", "A  b\tc", "b c d e f b c d e"] * 3
    sets = ngram_sets(texts, 3)
    assert [len(s) for s in sets] == [len(grams(text, 3)) for text in texts]
    assert set(sets[3].tolist()) < set(sets[0].tolist())


def test_url_verdicts(spark):
    urls = ["http://a.net/x", "https://www.example.net/en/1", "https://www.example.net/fr", "http://example.com/de/q?x=/en/",
            "http://EXAMPLE.com/de/", "http://my.org/fr/", "http://myorg/fr/", "no scheme", None, "http://b.net", "x://h#a/b", ""]
    found = {row.page_id: row[1:] for row in url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[i][2] for i in range(len(urls))] == [
        "net/", "example.net/en/", "net/", "example.com/de/", "example.com/de/", "org/fr/", None, None, None, None, None, None]
    assert found[4][:2] == ("example.com", "/de/") and found[8][:2] == ("", "") and found[10][:2] == ("h", "")
    assert found[0][3] == "block" and found[8][3] == "allow"


def test_mined_combinations_judge_other_urls(spark):
    pages = [(i, f"http://h{i}.net/pills/{i}") for i in range(50)] + [(i, f"http://h{i}.org/fr/news/{i}") for i in range(50, 100)]
    pages += [(100, "http://shop.com/pills/9"), (101, "http://paper.com/news"), (101, "http://paper.com/news")]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).where("page_id >= 100").collect()
    assert sorted((row.page_id, row.rule, row.verdict) for row in found) == [
        (100, None, "block"), (101, None, "allow"), (101, None, "allow")]


def labelled_texts(n, seed):
    """Made-up texts; toxic ones hold one or two words of a short list."""
    choose = random.Random(seed)
    for i in range(n):
        words = [f"{choose.choice('bcdfg')}{choose.choice('aeiou')}{choose.choice('lmnrst')}" for _ in range(choose.randint(5, 80))]
        toxic = int(i % 4 == 0)
        for _ in range(toxic * choose.randint(1, 2)):
            words[choose.randrange(len(words))] = choose.choice(["zug", "Zog", "zag"])
        yield i, " ".join(words), toxic


def test_toxicity_on_held_out_texts(spark):
    train = spark.createDataFrame(list(labelled_texts(1500, 1)), "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(1, None, 1), (2, "x", None)], train.schema)
    model = toxicity.fit_toxicity(train.unionByName(odd))
    test = spark.createDataFrame(list(labelled_texts(400, 2)), train.schema)
    scores = toxicity.score_toxicity(test, model, "toxicity").collect()
    assert sum((row.toxicity >= 0.7) == row.toxic for row in scores) > 390
    empty = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "toxicity long, text string"), model).collect()
    assert [row.toxicity < 0.5 for row in empty] == [True, True]
    assert toxicity.fit_toxicity(train.limit(0)).score("anything") == 0.5


def test_network_prefers_text_in_order(spark):
    choose = random.Random(9)
    follows = {w: [f"v{(i * 7 + k) % 40}" for k in range(3)] for i, w in enumerate(f"v{i}" for i in range(40))}
    texts = []
    for doc_id in range(600):
        words = ["v0"]
        for _ in range(150):
            words.append(choose.choice(follows[words[-1]]))
        texts.append((doc_id, " ".join(words)))
    frame = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    frequent = pseudo_likelihood.frequent_words(frame.where("text is not null"))
    network = pseudo_likelihood.fit_network(frame.where("text is not null"), frequent)
    vocabulary, better, random_numbers = pseudo_likelihood.Vocabulary(frequent), 0, np.random.default_rng(0)
    for _, text in texts[:100]:
        symbols = vocabulary.symbols(text)
        mixed = np.concatenate([symbols[:2], random_numbers.permutation(symbols[2:-2]), symbols[-2:]])
        better += pseudo_likelihood.log_likelihood(network, symbols) > pseudo_likelihood.log_likelihood(network, mixed)
    assert better >= 95
    found = defaultdict(list)
    for row in pseudo_likelihood.score_documents(frame).collect():
        found[row.doc_id].append((row.n_words, row.log_likelihood))
    assert found[1000] == found[1001] == [(0, 0.0)] and len(found) == 602


def test_rare_words_have_probabilities_of_their_own(spark):
    # Made-up words with one ending: "rarest" occurs once, "rarerest" 30 times, and neither has a symbol of its own.
    common = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join(common)) for i in range(60)] + [(100 + i, "w1 w2 rarerest w3 w4") for i in range(30)]
    texts += [(200, "w1 w2 rarest w3 w4"), (201, "w1 w2 w3 w4")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = {row.doc_id: row.log_likelihood for row in pseudo_likelihood.score_documents(frame).collect()}
    assert abs(found[100] - found[200] - np.log(30)) < 1e-6
    counts = pseudo_likelihood.frequent_words(frame)
    assert set(counts.frequent) == set(common) and sum(counts.endings) == 31
    # The probabilities of all symbols at one place add up to 1.
    network = pseudo_likelihood.Network(counts)
    chances = [np.exp(pseudo_likelihood.word_likelihoods(network, np.array([0, 0, symbol, 0, 0]))[0]) for symbol in range(1, network.symbols)]
    assert abs(sum(chances) - 1) < 1e-5


def test_network_has_no_more_copies_than_words_for_them(spark):
    # Made-up texts, too few for a second copy: it must not matter in how many parts they come.
    text = "concat_ws(' ', transform(sequence(1, 100), i -> concat('w', (id * 7 + i * i) % 97))) AS text"
    whole, parts = (spark.range(0, 60, 1, n).selectExpr("id AS doc_id", text) for n in (1, 12))
    counts = pseudo_likelihood.frequent_words(whole)
    one, other = (pseudo_likelihood.fit_network(frame, counts).rows for frame in (whole, parts))
    assert np.allclose(one, other, atol=1e-6)


def test_toxicity_keeps_to_the_classes_shares(spark):
    # Made-up texts that say nothing about their label, one in ten of which is toxic.
    choose = random.Random(4)
    rows = [(i, " ".join(choose.choices("abcdefgh", k=30)), int(i % 10 == 0)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_from_labels(frame, frame.select("doc_id", "toxic"), most=150)
    assert 0.05 < np.mean([model.score(text) for _, text, _ in rows]) < 0.2


def test_toxic_expressions_of_ordinary_words(spark):
    # Made-up texts: "ka" and "ko" are in all of them, and only in toxic ones does "ko" follow "ka".
    choose = random.Random(12)

    def text(toxic):
        words = [f"{choose.choice('bcdfg')}{choose.choice('aeiou')}" for _ in range(30)]
        words[5:5] = ["ka", "ko"] if toxic else ["ko", "ka"]
        return " ".join(words)

    train = [(i, text(i % 2), i % 2) for i in range(1500)]
    model = toxicity.fit_toxicity(spark.createDataFrame(train, "doc_id long, text string, toxic int"))
    assert sum((model.score(text(i % 2)) >= 0.5) == i % 2 for i in range(200)) > 190


def test_probabilities_of_words_add_up_to_one():
    choose = np.random.default_rng(5)
    pairs = {name: choose.poisson(rate, (30, 30)) for name, rate in (("ordinary", 2.0), ("toxic", 0.2))}
    pairs["toxic"][3] = 0
    alone = toxicity.word_probabilities(*((counts > 0).sum(axis=0) for counts in pairs.values()))
    for name, counts in pairs.items():
        assert abs(alone[name].sum() - 1) < 1e-9
        for of_first in counts:
            given = toxicity.pair_probabilities(np.append(of_first, 0), of_first.sum(), (of_first > 0).sum(), alone[name])
            assert abs(given.sum() - 1) < 1e-9


def test_urls_of_many_words_that_occur_together(spark):
    """Sixteen words that always come together have 65,535 subsets; any one of them is enough to tell a URL."""
    path = "/".join(f"word{i}" for i in range(16))
    urls = [f"http://a.net/{path}"] * 50 + [f"http://b.org/fr/page{i}" for i in range(50)]
    urls += [f"http://c.dev/{path}", "http://c.dev/word3", "http://c.dev/fr", "http://c.dev/other", None]
    judged = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    verdicts = {row.page_id: row.verdict for row in judged.collect()}
    assert [verdicts[i] for i in (0, 50, 100, 101, 102, 103, 104)] == ["block", "allow", "block", "block", "allow", "allow", "allow"]
