"""Main text of web pages, by wrappers induced from pages of the same host.

Pages of a host are made from one template.  Aligning the element trees of some of them
(simple tree matching) shows which elements hold the same text at the same place: those
that most of the host's pages hold are the template.  Elements whose text varies are its slots and hold content, unless their tag
or class says that they are navigation, adverts, comments and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.joins import join_dimension
from lakeshelf.llm.url_rules import host_of
from lakeshelf.session import materialize

#: Groups of a host's pages that two pages each are aligned from, and the fewest different pages that show what is constant.
WRAPPER_SLOTS, LEAST_PAGES = 4, 4
#: Share of a host's different pages that hold what belongs to its template.
TEMPLATE_SHARE = 0.8
TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var".split())
#: Elements that end a paragraph or an entry that was left open.
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main menu nav ol p pre section table ul".split())
SAME_ENDS = {"li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements, and whole names in a class, id or role, that mark what is not the article.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "head", "button", "select", "dialog"}
ASIDE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice notices "
                  "popup promo related search share sharing sidebar social sponsor sponsored subscribe widget".split())
ARTICLE = {"article", "main"}
#: Parts of an article whose id only names their subject.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TITLED = {"section", *HEADINGS}
#: Elements inside each other that are told apart; what is nested deeper belongs to the last of them.
DEEPEST = 256


class Element:
    """A block element: its label, the elements and texts in it, and whether it is kept apart from the article."""

    __slots__ = ("tag", "label", "aside", "children")

    def __init__(self, tag: str, label: str, aside: bool):
        self.tag, self.label, self.aside = tag, label, aside
        self.children: list[Element | str] = []

    def text(self) -> str:
        return "\n".join(child if isinstance(child, str) else child.text() for child in self.children)


def parse(page: str) -> Element:
    """The tree of a page's block elements.  Inline elements only carry text on; scripts and styles are left out."""
    root = Element("", "", False)
    stack, pending, at = [root], [], 0
    deeper: list[str] = []  # open elements too deep to be told from the one around them
    #: Every main element and outermost article, and the elements around it.
    articles: list[tuple[Element, list[Element]]] = []

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(pending)).split()):
            stack[-1].children.append(text)
        pending.clear()

    while found := TAG.search(page, at):
        pending.append(page[at:found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            pending.append(" ")
            continue
        if tag in RAW and not closing:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        end_block()
        if closing and tag in deeper:
            while deeper.pop() != tag:
                pass
            continue
        if closing:
            if any(element.tag == tag for element in stack[1:]):
                deeper.clear()
                while stack.pop().tag != tag:
                    pass
            continue
        ended = "p" if tag in ENDS_PARAGRAPH else tag if tag in SAME_ENDS else None
        for place in range(len(stack) - 1, 0, -1):
            if stack[place].tag == ended:
                del stack[place:]
                break
            if stack[place].tag not in ("p", ended):
                break
        if tag in VOID:
            continue
        if len(stack) == DEEPEST:
            deeper.append(tag)
            continue
        named = [(kind.lower(), "".join(values).lower()) for kind, *values in NAMES.findall(found[3])]
        in_article = any(element.tag in ARTICLE for element in stack)
        telling = " ".join(names for kind, names in named if not (kind == "id" and in_article and tag in TITLED))
        aside = (tag in ASIDE_TAGS or (tag == "header" and not in_article)
                 or tag not in ("html", "body", *ARTICLE) and not ASIDE_WORDS.isdisjoint(telling.split()))
        element = Element(tag, f"{tag}.{' '.join(names for _, names in named if names)}", aside)
        if tag == "main" or tag == "article" and all(outer.tag != "article" for outer in stack):
            articles.append((element, stack[1:]))
        stack[-1].children.append(element)
        stack.append(element)
    pending.append(page[at:] if "<" not in page[at:] else re.sub(r"<[a-zA-Z/!][^<]*$", "", page[at:]))
    end_block()
    _keep_around_article(articles)
    return root


def _keep_around_article(articles: list[tuple[Element, list[Element]]]) -> None:
    """What holds the main element or the longest article is no aside, whatever its name; teasers may lie in asides."""
    if any(outer.aside for _, around in articles for outer in around):
        longest = max((pair for pair in articles if pair[0].tag == "article"), key=lambda pair: len(pair[0].text()), default=None)
        for element, around in articles:
            if element.tag == "main" or element is longest[0]:
                for outer in around:
                    outer.aside = outer.aside and outer.tag in ASIDE_TAGS - {"form"}


def match_trees(left: Element, right: Element) -> tuple[int, list[tuple[Element, Element]]]:
    """Simple tree matching: the largest number of elements that pair up in order, and the pairs."""
    if left.label != right.label:
        return 0, []
    ours, theirs = ([c for c in side.children if not isinstance(c, str)] for side in (left, right))
    best = [[(0, [])] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i, mine in enumerate(ours, 1):
        for j, other in enumerate(theirs, 1):
            size, pairs = match_trees(mine, other)
            options = (best[i - 1][j], best[i][j - 1], (best[i - 1][j - 1][0] + size, (best[i - 1][j - 1], pairs)))
            best[i][j] = max(options, key=lambda option: option[0])
    pairs, option = [(left, right)], best[-1][-1][1]
    while option:  # pairs are kept as (what came before, pairs of this child)
        before, own = option
        pairs.extend(own)
        option = before[1]
    return best[-1][-1][0] + 1, pairs


def block_key(element: Element) -> int:
    """A hash of an element's label and text."""
    return int.from_bytes(blake2b(f"{element.label}\n{element.text()}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def block_keys(element: Element) -> set[int]:
    """The keys of all elements with text in an element."""
    keys = set()
    for child in element.children:
        if not isinstance(child, str) and child.text():
            keys |= {block_key(child)} | block_keys(child)
    return keys


def induce_wrapper(pages: list[str]) -> list[int]:
    """Keys of the elements that hold the same text at the same place of two pages, from pages of one host."""
    trees = [parse(page) for page in pages]
    return sorted({block_key(mine) for left, right in zip(trees, trees[1:]) for mine, theirs in match_trees(left, right)[1]
                   if mine.tag and (text := mine.text()) and text == theirs.text()})


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks in page order, a line each.

    Content is what is neither in ``template`` nor an aside, in the page's ``article`` or ``main``
    elements if it has any.  An article that is all template is the host's only one and stays.
    """
    root = parse(page)

    def articles(element: Element) -> Iterator[Element]:
        for child in element.children:
            if not isinstance(child, str) and not child.aside:
                yield from [child] if child.tag in ARTICLE else articles(child)

    def constant(child: Element | str) -> bool:
        return not isinstance(child, str) and (child.aside or block_key(child) in template)

    def blocks(element: Element, template: frozenset[int], in_article: bool = False) -> Iterator[str]:
        for child, following in zip(element.children, [*element.children[1:], None]):
            if isinstance(child, str):
                yield child
            elif child.aside:
                continue
            elif in_article and template and child.tag in HEADINGS and following is not None and not constant(following):
                yield from blocks(child, frozenset())  # articles may share headings over texts of their own
            elif not template or block_key(child) not in template:
                yield from blocks(child, template, in_article)

    if found := list(articles(root)):
        own = [block for article in found for block in blocks(article, template, True)]
        return "\n".join(own or [block for article in found for block in blocks(article, frozenset())])
    return "\n".join(blocks(root, template))


def described(pages: DataFrame) -> DataFrame:
    """host, page (a hash of the html), a hash of the page's text (null for none) and its elements' keys."""
    rows = pages.select("host", F.xxhash64("html").alias("page"), "html")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [parse(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([block_key(tree) if tree.children else None for tree in trees], pa.int64()),
                 pa.array([list(block_keys(tree)) for tree in trees], pa.list_(pa.int64()))], names=["host", "page", "hash", "keys"])

    return rows.mapInArrow(describe, "host string, page bigint, hash bigint, keys array<bigint>")


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, template): keys of the elements that aligned pages share and most of the host's different pages hold.

    All pages are counted by their elements' keys.  Only the html of the few that are aligned is fetched.
    """
    facts = materialize(described(pages)).where("hash is not null")
    # The first and last page of each slot: two different pages of a host are never both left out.
    ends = [F.struct(which("hash").alias("hash"), by("page", "hash").alias("page")) for which, by in ((F.min, F.min_by), (F.max, F.max_by))]
    samples = (facts.groupBy("host", F.pmod("hash", F.lit(WRAPPER_SLOTS)).alias("slot")).agg(F.array(*ends).alias("ends"))
               .select("host", F.explode("ends").alias("end")).select("host", "end.*").distinct())
    found = (join_dimension(pages.withColumn("page", F.xxhash64("html")), samples, ["host", "page"], "inner")
             .groupBy("host", "hash").agg(F.min("html").alias("html")))

    def induce(table: pa.Table) -> pa.Table:
        keys = induce_wrapper(table.sort_by("hash")["html"].to_pylist())
        return pa.table({"host": pa.array(table["host"][:1].to_pylist() * len(keys), pa.string()), "key": pa.array(keys, pa.int64())})

    different = facts.groupBy("host", "hash").agg(F.first("keys").alias("keys"))
    # A null key counts the host's pages.
    held = (different.select("host", F.explode(F.concat("keys", F.array(F.lit(None).cast("bigint")))).alias("key"))
            .groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES * TEMPLATE_SHARE))
    totals = held.where(F.col("key").isNull() & (F.col("n") >= LEAST_PAGES)).select("host", F.col("n").alias("pages"))
    return (found.groupBy("host").applyInArrow(induce, "host string, key bigint").join(held, ["host", "key"]).join(totals, "host")
            .where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).groupBy("host").agg(F.collect_list("key").alias("template")))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page; null or empty html has an empty text.

    Repeated pages stay repeated.  Pages without a host share the empty one.  Templates go to the pages
    if they are few enough, so that no page is shuffled and a large host is spread like any other.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = materialize(wrappers(rows.select("host", "html")))
    joined = join_dimension(rows, templates, "host", "left").select("page_id", "url", "html", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, frozenset(template or ())) for page, template
                     in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return joined.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))
