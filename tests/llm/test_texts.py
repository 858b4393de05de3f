"""Operators that work text by text: tokenizing, packing, fingerprints, HTML, benchmark search."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshelf.llm import decontamination, fingerprints, html_text, packing, token_counts, token_matrices
from lakeshelf.llm.pretokens import WordEncoder, read_tokenizer

TEXTS = [None, "", " ", "Hello world", "Hello  world\n\nagain ", "It's 12½ ²x_y <|endoftext|> end", "ÉCOLE Σας İ ñ",
         "中文 🙂 text", "word " * 7000, "same text", "same text", "a\x00b\tc"]
DOCUMENTS = "doc_id long, text string, n_tokens string, length int"


@pytest.fixture()
def documents(spark):
    rows = [(i, text, "other", 5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None), (3, "Hello world", "x", 1)], DOCUMENTS).repartition(3)


def library_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys(name):
    choose = random.Random(3)
    parts = ["a", "'s", "'LL", " ", "\n", "  ", "É", "é", "ß", "1", "²", "_", "<|", "<|endoftext|>", "\t", "\xa0", "—", "Σ", "中",
             "the ", "Hello", "\x00"]
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 12))) for _ in range(3000)] + [t or "" for t in TEXTS]
    encoder = WordEncoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.ids(texts)] == expected


def test_token_counts(documents):
    found = token_counts.count_tokens(documents, read_tokenizer("byte_bpe_50k.json")).collect()
    expected = Counter((row.doc_id, len((row.text or "").encode()), len(library_ids("byte_bpe_50k.json", row.text)))
                       for row in documents.collect())
    assert Counter(map(tuple, found)) == expected
    assert token_counts.count_tokens(documents.limit(0), read_tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_holds_every_id_once(documents):
    pieces = packing.pack_documents(documents.where("doc_id != 3"), read_tokenizer("word_bpe_49k.json")).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in enumerate(TEXTS):
        if doc_id == 3:
            continue
        ids, at = np.array([*library_ids("word_bpe_49k.json", text), 1], dtype="<u4"), 0
        for piece in sorted(by_document[doc_id], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:at].tobytes())
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.WINDOW
    assert packing.pack_documents(documents.limit(0), read_tokenizer("word_bpe_49k.json")).count() == 0


def test_plan_wastes_little_and_places_every_piece_once():
    choose = random.Random(5)
    histogram = {length: choose.randint(0, 40) for length in [*range(1, 64), *range(64, 2049, 64)]} | {64: 5000}
    plan = packing.plan_sequences(histogram)
    used = set()
    for length, count in histogram.items():
        rows = plan[length].tolist()
        for rank in range(count):
            first_rank, first, together, base = max(row for row in rows if row[0] <= rank)
            copy, slot = divmod(rank - first_rank, together)
            spots = {(first + copy, base + slot * length + i) for i in range(0, length, 63)}
            assert not used & spots
            used |= spots
    sequences = max(sequence for sequence, _ in used) + 1
    assert sequences * packing.WINDOW <= sum(n * c for n, c in histogram.items()) * 1.01 + packing.WINDOW


def test_non_negative_least_squares_meets_its_conditions():
    random_numbers = np.random.default_rng(2)
    for _ in range(20):
        matrix, target = random_numbers.random((6, 15)), random_numbers.normal(size=6)
        x = packing.non_negative_least_squares(matrix, target)
        gradient = matrix.T @ (target - matrix @ x)
        assert (x >= 0).all() and (gradient < 1e-6).all() and abs(gradient @ x) < 1e-6


def test_token_matrix_round_trip(documents):
    rows = token_matrices.token_matrix(documents.where("doc_id != 3"), read_tokenizer("word_bpe_49k.json"), end_id=7).collect()
    segments = defaultdict(dict)
    for row in rows:
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == token_matrices.WINDOW
        for k, (doc_id, start) in enumerate(zip(row.doc_ids, row.starts)):
            a, b = row.segment_ends[k:k + 2]
            segments[doc_id][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    for doc_id, text in enumerate(TEXTS):
        if doc_id != 3:
            assert sum((ids for _, ids in sorted(segments[doc_id].items())), []) == [*library_ids("word_bpe_49k.json", text), 7]


def test_best_fit_takes_the_fullest_sequence():
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(100 - length)
    sequences = token_matrices.best_fit(lengths, 100)
    assert sorted(100 - int(lengths[s].sum()) for s in sequences) == sorted(rooms)


def test_fingerprints(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(0, long), (1, long), (2, " ".join(long.split()[:1000])), (3, "Some words"), (4, None), (5, " "), (6, "other text here")]
    sketches = {row.id: row for row in fingerprints.with_sketch(spark.createDataFrame(rows, "id int, text string")).select(
        "id", "sketch", fingerprints.as_text(F.col("sketch")).alias("name")).collect()}
    assert sketches[0].name == sketches[1].name != sketches[2].name
    assert abs(len(sketches[0].sketch) / 3996 - fingerprints.FRACTION) < 0.03
    assert sketches[4].sketch == sketches[5].sketch == [] and len(sketches[3].sketch) == 1
    pair = spark.createDataFrame([(sketches[2].sketch, sketches[0].sketch, sketches[6].sketch)], "a array<long>, b array<long>, c array<long>")
    found = pair.select(fingerprints.containment(F.col("a"), F.col("b")), fingerprints.resemblance(F.col("a"), F.col("b")),
                        fingerprints.resemblance(F.col("a"), F.col("c")),
                        fingerprints.merge_sketches(F.col("a"), F.col("b"))).first()
    assert found[0] == 1 and abs(found[1] - 0.25) < 0.05 and found[2] == 0 and found[3] == sketches[0].sketch


def test_main_text_of_a_page():
    # A page made up for this test.
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>"</script></head><body>
    <header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>One
    <b>two</b>&nbsp;three<br>four<p>Next<p>5 &lt; 6<form>Sign up</form><div class="comments">Nice!</div></article>
    <aside>More</aside><footer>&copy;</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nOne two three four\nNext\n5 < 6"
    assert html_text.main_text("") == "" and html_text.main_text("plain <b>text") == "plain text"


def test_wrappers_leave_out_what_a_hosts_pages_share(spark):
    pages = [(i, "http://a.example/x", f"<body><div>Welcome</div><div>Story {i}</div></body>") for i in range(40)]
    pages += [(40, None, None), (41, "http://b.example/", "<p>Alone</p>"), (41, "http://b.example/", "<p>Alone</p>")]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((row.page_id, row.text) for row in found) == [
        *((i, f"Story {i}") for i in range(40)), (40, ""), (41, "Alone"), (41, "Alone")]


def edits(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for letter in text:
        above, row = row, [0]
        for i, mine in enumerate(item, 1):
            row.append(min(above[i] + 1, row[i - 1] + 1, above[i - 1] + (mine != letter)))
        best = min(best, row[-1])
    return best


def test_benchmark_search_equals_edit_distance(spark):
    choose = random.Random(6)
    letters = lambda n: "".join(choose.choices("abcdef", k=n))
    items = [(i, letters(choose.randint(10, 90))) for i in range(12)]
    documents = []
    for doc_id in range(80):
        copy = list(choose.choice(items)[1])
        for _ in range(choose.randint(0, 8)):
            copy[choose.randrange(len(copy))] = choose.choice(["", "a", "bc"])
        documents.append((doc_id, letters(60) + "".join(copy) + letters(40)))
    expected = {(doc_id, number, edits(item, text)) for doc_id, text in documents for number, item in items
                if edits(item, text) <= int(len(item) * decontamination.ERROR_RATE)}
    frame = spark.createDataFrame([*documents, (99, None), (98, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, " ")], "item_id long, text string")
    assert {tuple(row) for row in decontamination.contaminated(frame, benchmark).collect()} == expected
    assert decontamination.contaminated(frame, benchmark.limit(0)).count() == 0


def test_benchmark_search_finds_edited_copies_of_items_with_repeats():
    # Pieces 0 and 3 of this made-up item are equal; the copy has one edit in each of pieces 0, 1 and 2.
    item = "abcdefgh" + "ijklmnop" + "qrstuvwx" + "abcdefgh" + "yz012345"
    copy = "abcdXfgh" + "ijklXnop" + "qrstXvwx" + "abcdefgh" + "yz012345"
    search = decontamination.ItemSearch({0: item}, decontamination.ERROR_RATE)
    assert search.matches("6789" * 10 + copy + "6789" * 10) == {0: 3}


def test_names_do_not_drop_the_article_or_its_sections():
    # Pages made up for this test.
    story = '<article><h2 id="related-work">Related work</h2><section id="search"><p>How we searched</p></section><div class="ad">Buy</div></article>'
    for name in ("has-sidebar", "sidebar"):
        page = f'<body><div class="{name}">{story}</div><div class="related"><article>Teaser</article></div></body>'
        assert html_text.main_text(page) == "Related work\nHow we searched"
    assert html_text.main_text(f"<body><form id=page>{story}</form></body>") == "Related work\nHow we searched"


def test_every_host_with_four_different_pages_has_a_template(spark):
    # Made-up hosts: four stories each, one of them in many copies that differ only in a script.
    pages = [(host * 100 + i, f"http://h{host}.example/", f"<body><div>Menu</div><div>Story {host} {min(i, 3)}</div><script>{i}</script></body>")
             for host in range(20) for i in range(12)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(row.page_id, row.text) for row in found} == {(host * 100 + i, f"Story {host} {min(i, 3)}") for host in range(20) for i in range(12)}


def test_templates_reach_into_articles(spark):
    # Made-up pages with a sign-up line under a neutral class in each article.
    pages = [(i, "http://a.example/", f'<body><article><p>Story {i}</p><div class="box">Join our list</div></article></body>') for i in range(6)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(row.page_id, row.text) for row in found} == {(i, f"Story {i}") for i in range(6)}


def test_templates_go_from_articles_but_headings_over_own_texts_stay(spark):
    page = "<body><article><p>Join our circle of readers today</p><h2>Summary</h2><p>Story {0} of its own</p><div><h3>Circle</h3><p>Write to us</p></div></article></body>"
    pages = [(i, "http://a.net/x", page.format(f"number {i}")) for i in range(6)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: f"Summary\nStory number {i} of its own" for i in range(6)}


def test_deeply_nested_pages(spark):
    deep = "<div>" * 5000 + "inside" + "</div>" * 5000 + "<p>after</p>"
    assert html_text.main_text(f"<body><p>before</p>{deep}</body>") == "before\ninside\nafter"
    pages = [(i, "http://a.net/x", f"<body><p>{i}</p>{deep}</body>") for i in range(5)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: str(i) for i in range(5)}
