"""Main text of web pages: the best-scoring run of words and tags.

A page is read as a row of tokens.  Words score positive, tags negative, and words inside an element that
seldom holds article text score negative too; one linear scan finds the run with the largest sum.  What an
element's name, class or id is worth is learned from pages that mark up their own article, on top of a few
prior counts for elements whose purpose their name states.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import table_path

#: Pages from which weights are learned, about.
LABELLED_PAGES = 2000
PRIOR_WORDS = 200
#: What a tag takes from a run, in words; markup of the article itself is no sign of its end.
TAG_COST, TAG_COST_IN_ARTICLE = 0.1, 0.001

#: Score of a word outside the article that a page marks.
_OUTSIDE = -1.0

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile("[a-z0-9]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = frozenset(["article", "main"])
#: Elements and names of classes, ids and roles that state a purpose other than the article's text.
_ASIDE_ELEMENTS = frozenset("nav footer aside form menu dialog button".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer form header menu modal nav navbar navigation newsletter notice notices popup promo related replies search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that surround an article; the others may stand amid its text.
_FRAME = frozenset("nav footer menu header breadcrumb breadcrumbs comment comments contentinfo disqus navbar navigation replies sidebar toolbar".split())
#: Words that make a name tell what a page has or is about, as in "no-sidebar" or "category-social".
_ABOUT = frozenset("no not has with without category tag topic".split())
_MARKED = re.compile(r"<(article|main)\b", re.I)


def _keys(name: str, attrs: str) -> list[str]:
    """An element's own name, and one key for each name in its class, id and role; names of the whole page say nothing."""
    if name in ("html", "body"):
        return []
    keys = [] if name in ("div", "section", "p", "td", "tr", "table", "tbody") or name in _ARTICLE else [name]
    for _, *values in _ATTRIBUTE.findall(attrs) if attrs else []:
        keys += [f".{w}" for w in "".join(values).lower().split()]
    return keys


def _prior(key: str, in_article: bool = False) -> float:
    if key == "header":
        return 0 if in_article else PRIOR_WORDS
    return PRIOR_WORDS if key in _ASIDE_ELEMENTS or _states(key, _ASIDE_NAMES) else 0


def _states(key: str, purposes: frozenset[str]) -> bool:
    """Whether a name begins or ends with the word for a purpose, as "site-header" and "comment-list" do."""
    words = _WORD.findall(key) if key[:1] == "." else []
    return bool(words) and (words[0] in purposes or words[-1] in purposes) and _ABOUT.isdisjoint(words)


def _walk(page: str) -> Iterator[tuple[str, str, list[list[str]], bool]]:
    """``(kind, text, keys of the open elements, inside an article)`` of every token; kinds: text, inline, break, tag."""
    stack: list[tuple[str, list[str]]] = []
    articles, at = 0, 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield "text", page[at : m.start()], [k for _, k in stack if k], articles > 0
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            yield "inline", name, [], articles > 0
            continue
        if name == "br":
            yield "break", name, [], articles > 0
            continue
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                articles -= sum(n in _ARTICLE for n, _ in stack[depth:])
                del stack[depth:]
        elif name not in _EMPTY:
            if stack and stack[-1][0] in ("p", "li") and (stack[-1][0] == "p" or name == "li"):
                stack.pop()
            keys = _keys(name, m["attrs"])
            if articles and "header" in keys:
                keys.remove("header")
            stack.append((name, keys))
            articles += name in _ARTICLE
        yield "tag", name, [k for _, k in stack if k], articles > 0
    if at < len(page):
        yield "text", page[at:], [k for _, k in stack if k], articles > 0


def label_counts(page: str) -> Counter:
    """Words inside and outside the marked article by key; nothing for a page without such markup.

    Words outside count only against the outermost element with a key, since lists in a menu say nothing
    about lists in articles.
    """
    counts: Counter = Counter()
    if not _MARKED.search(page):
        return counts
    for kind, text, open_keys, inside in _walk(page):
        if kind == "text" and open_keys:
            n = len(text.split())
            for k in [k for keys in open_keys for k in keys] if inside else open_keys[0]:
                counts[k, inside] += n
    return counts


def learn_weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Score of a word inside an element with each key: the log odds that such words belong to the article."""
    keys = {k for k, _ in counts}
    odds = {k: math.log((counts.get((k, True), 0) + 5) / (counts.get((k, False), 0) + _prior(k) + 1)) for k in keys}
    return {k: max(-4.0, min(1.0, v)) for k, v in odds.items()}


def _word_score(open_keys: list[list[str]], weights: dict[str, float]) -> float:
    worst = 1.0
    for keys in open_keys:
        for k in keys:
            worst = min(worst, weights[k] if k in weights else -4.0 if _prior(k) else 1.0)
    return worst


def _is_insert(open_keys: list[list[str]], weights: dict[str, float]) -> bool:
    """Whether the outermost element whose words score negative may stand amid an article, as adverts, notices and forms do."""
    outer = next(([k for k in keys if _word_score([[k]], weights) <= 0] for keys in open_keys if _word_score([keys], weights) <= 0), [])
    return any(k not in _FRAME and not _states(k, _FRAME) for k in outer)


def best_run(scores: list[float], costs: list[float]) -> tuple[int, int]:
    """Start and end of the blocks whose scores, less the costs between them, have the largest sum; the first of equals.

    The run is empty where no sum is positive.
    """
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (score, cost) in enumerate(zip(scores, costs)):
        if total <= cost:
            total, start = 0.0, i
        else:
            total -= cost
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text blocks of the best run, joined by two newlines; empty without any positive run.

    Elements inside the run whose words score negative (an advert amid the article) are left out.  Where a page
    marks its article, such elements do not count against the run, and words outside the article never belong to
    it.  On a page that marks none, such an element costs the run one tag, so it cannot split the article; menus, footers and comments count in full, as the text beyond them is
    seldom the article's.
    """
    unmarked = not _MARKED.search(page or "")
    blocks: list[list] = [[[], 0.0, 0.0]]  # text pieces, score of the words, cost of the tags before them
    for kind, text, open_keys, inside in _walk(page or ""):
        if kind == "text":
            score = _word_score(open_keys, weights) if unmarked or inside else _OUTSIDE
            free = inside or score < 0 and unmarked and _is_insert(open_keys, weights)
            blocks[-1][1] += (max(0.0, score) if free else score) * len(text.split())
            if score > 0:
                blocks[-1][0].append(text)
        elif kind == "break":
            blocks[-1][0].append(" ")
        elif kind == "tag":
            if blocks[-1][0] or blocks[-1][1]:
                blocks.append([[], 0.0, 0.0])
            # The end tag of an insert is outside it, and the only one that counts.
            if not (unmarked and _is_insert(open_keys, weights)):
                blocks[-1][2] += TAG_COST_IN_ARTICLE if inside else TAG_COST
    span = best_run([score for _, score, _ in blocks], [tags for _, _, tags in blocks])
    texts = (" ".join(html.unescape("".join(pieces)).split()) for pieces, _, _ in blocks[slice(*span)])
    return "\n\n".join(t for t in texts if t)


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()
    for batch in batches:
        for page in batch.column("html"):
            total.update(label_counts(page.as_py()))
    yield pa.RecordBatch.from_pydict(
        {"key": pa.array([k for k, _ in total], pa.string()), "inside": pa.array([i for _, i in total], pa.bool_()), "words": pa.array(total.values(), pa.int64())}
    )


def _extract(weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), weights) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return run


def extract_pages(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """Per row of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``.

    ``text`` holds the article's blocks in page order, white space inside a block as one blank, character
    references decoded; it is empty for a null, empty or wordless page.  ``n_chars`` counts its code points.
    Weights come from about ``labelled_pages`` pages that mark up their article (all, if there are fewer), chosen by
    a hash of id and address.  Repeated rows are extracted each; extra columns are ignored.
    """
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    marked = F.col("html").rlike(r"(?i)<(article|main)\b")
    share = labelled_pages / max(1, source.where(marked).count())
    # Hashes spread evenly over all longs, so those below a limit are a fixed share; no page is moved to choose it.
    chosen = F.xxhash64("page_id", "url") < int((share - 0.5) * 2**64) if share < 1 else F.lit(True)
    sample = source.where(chosen).where(marked).select("html")
    counts = sample.mapInArrow(_count_labels, "key string, inside boolean, words long").groupBy("key", "inside").agg(F.sum("words").alias("words"))
    weights = learn_weights({(r.key, r.inside): r.words for r in counts.collect()})
    return source.mapInArrow(_extract(weights), "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_pages(spark.read.parquet(table_path(tables_dir, "pages")))
