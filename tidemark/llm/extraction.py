"""The main text of web pages.

Every page is compared with the other pages of its host: the words of its blocks form a stream, and the suffixes of
all streams of a host are brought together by their first ``RUN`` words. Runs that recur are boilerplate; a block that they
cover is removed, and one with words of its own stays.

Markup settles what the comparison can't. It drops menus, notices, adverts and comments that are worded only once, and
it tells how often a run must recur. On pages that mark no article, ``PAGES`` distinct pages are enough. In a marked
article, which may quote others or be posted again, a run is a notice of the site only if ``SHARE`` of all
marked pages of the host have it, and ``MARKED_PAGES`` at least; an article is never removed whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.operators.sizing import broadcast_if_small

RUN, PAGES = 8, 3
SHARE, MARKED_PAGES = 0.75, 10

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
LABELS = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = set("script style title template noscript textarea iframe object svg math".split())
CHROME = set("nav footer aside form head menu dialog button select".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Words in a class, id or role that mark what surrounds an article.
CHROME_WORDS = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies
    disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
HEADER_WORDS = {"header", "masthead"}
# Elements that their class words never make chrome: on these, such words tell of the layout.
PAGE = {"html", "body", "main", "article"}
# A wrapper is chrome but for the articles in it. The elements of ``CLOSED`` are chrome with all they hold.
WRAPPER, CLOSED_CHROME = 1, 2
CLOSED = CHROME - {"form"}


def page_blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks of a page outside its chrome, and whether markup says that they are the article."""
    found: list[tuple[bool, str]] = []
    open_tags: list[tuple[str, int, bool]] = []  # tag, in which chrome, in the article
    block: list[str] = []
    at, chrome, article = 0, 0, False

    def end_block() -> None:
        text = " ".join("".join(block).split())
        if text and not chrome:
            found.append((article, text))
        block.clear()

    for tag in MARKUP.finditer(page):
        if tag.start() < at:  # inside a hidden element
            continue
        block.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            block.append(" ")
        if not name or name in VOID and name != "hr":
            continue
        if name in HIDDEN and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        words = set(re.findall(r"[a-z]+", " ".join(a or b or c for a, b, c in LABELS.findall(tag[3])).lower())) if tag[3] else set()
        labelled = name not in PAGE and bool(words & CHROME_WORDS or not article and words & HEADER_WORDS)
        marked = labelled or name in CHROME or not article and name == "header"
        if name in ("td", "th"):
            block.append(" ")
        elif name not in INLINE or marked:
            end_block()
        if tag[1]:
            if any(t == name for t, _, _ in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name not in VOID and (name not in INLINE or marked):
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()  # its end tag may be left out
            above = open_tags[-1] if open_tags else ("", 0, False)
            own = name in ("article", "main") or bool(words & {"main", "articlebody"}) and name != "body"
            inside = max(above[1], CLOSED_CHROME if name in CLOSED else WRAPPER if marked else 0)
            # Readers' comments are often articles too; they follow the text that they are about.
            if name in ("article", "main") and inside == WRAPPER and not ("comment" in words and any(a for a, _ in found)):
                inside = 0
            open_tags.append((name, inside, above[2] or own and not marked))
        _, chrome, article = open_tags[-1] if open_tags else ("", 0, False)
    block.append(html.unescape(page[at:]))
    end_block()
    sure = any(inside for inside, _ in found)
    return [text for inside, text in found if inside or not sure], sure


_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page, with the places of their first and last words in the page's stream."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part, marked, blocks = batch.slice(start, 200), [], []
            for page in part.column(3).to_pylist():
                found, sure = page_blocks(page or "")
                at, places = 0, []
                for text in found:
                    n = len(text.split())
                    places.append({"text": text, "first": at, "last": at + n - 1})
                    at += n
                blocks.append(places)
                marked.append(sure)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + part.num_rows), pa.int64()), *part.columns[:3], pa.array(marked, pa.bool_()), pa.array(blocks, _BLOCKS)],
                ["row", "id", "url", "host", "marked", "blocks"])
            row += part.num_rows


def _runs(blocks: pa.ListScalar) -> np.ndarray:
    """Fingerprints of the first ``RUN`` words of each suffix of a page's stream; a shorter stream is one run."""
    words = [word for block in blocks.as_py() for word in block["text"].split()]
    prints = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(RUN, len(words))
    runs = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + prints[i : i + len(runs)]
    return runs.view(np.int64)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            runs = pa.array([_runs(blocks) for blocks in part.column("blocks")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("host"), runs], ["row", "host", "runs"])


def _often_nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs on ``SHARE`` of a host's pages within a batch.

    A run on that share of all pages of a host has it in one batch at least, so none is missed.
    """
    for batch in batches:
        pages: dict[str, list[np.ndarray]] = {}
        for host, blocks in zip(batch.column("host").to_pylist(), batch.column("blocks")):
            pages.setdefault(host, []).append(np.unique(_runs(blocks)))
        for host, found in pages.items():
            runs, times = np.unique(np.concatenate(found), return_counts=True)
            runs = runs[times >= SHARE * len(found)]
            yield pa.RecordBatch.from_arrays([pa.array([host] * len(runs), pa.string()), pa.array(runs)], ["host", "run"])


def _recurring(rows: DataFrame) -> DataFrame:
    """The places (``row``, ``at``) of runs that recur on a host often enough to be boilerplate."""
    def suffixes(of: DataFrame) -> DataFrame:
        return (of.select("row", "host", "blocks").mapInArrow(_suffixes, "row long, host string, runs array<long>")
                .select("row", "host", F.posexplode("runs").alias("at", "run")))

    def on_pages(found: DataFrame) -> DataFrame:
        return found.select("host", "run", "row").distinct().groupBy("host", "run").agg(F.count("*").alias("pages"))

    plain, marked = suffixes(rows.where("not marked")), rows.where("marked")
    common = on_pages(plain).where(F.col("pages") >= PAGES).drop("pages")
    # Few runs are frequent anywhere, so only their places are moved and counted.
    often = stored(marked.select("host", "blocks").mapInArrow(_often_nearby, "host string, run long").distinct(), "frequent-runs")
    places = stored(suffixes(marked).join(broadcast_if_small(often), ["host", "run"]), "frequent-places")
    hosts = marked.groupBy("host").agg(F.count("*").alias("of")).where(F.col("of") >= MARKED_PAGES)
    notices = on_pages(places).join(hosts, "host").where((F.col("pages") >= MARKED_PAGES) & (F.col("pages") >= SHARE * F.col("of")))
    return (plain.join(common, ["host", "run"]).select("row", "at")
            .unionAll(places.join(notices, ["host", "run"]).select("row", "at")))


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every whole page: the id, the url and ``text``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined in page order by an
    empty line. Null and empty pages have an empty text. One row per input row, also for equal ids; pages without a url are compared among
    each other. Other columns are not looked at.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), "^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    rows = stored(rows.mapInArrow(_parsed, "row long, id long, url string, host string, marked boolean, "
                                           "blocks array<struct<text: string, first: int, last: int>>"), "page-blocks")
    covered = stored(_recurring(rows).groupBy(F.col("row").alias("of"))
                     .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("at", F.col("at") + RUN - 1)))).alias("covered")), "covered-words")
    gone = F.coalesce("covered", F.array().cast("array<int>"))
    own = F.filter("blocks", lambda b: F.size(F.array_except(F.sequence(b["first"], b["last"]), gone)) > 0)
    kept = F.when(F.col("covered").isNull() | F.col("marked") & (F.size(own) == 0), F.col("blocks")).otherwise(own)
    return (rows.join(broadcast_if_small(covered, 100_000), F.col("row") == F.col("of"), "left")
            .select("id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))
            .withColumnsRenamed({"id": id_col, "url": url_col}))
