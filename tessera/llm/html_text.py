"""Main text of web pages: the pages of a host vote on the path that holds their articles."""

from __future__ import annotations

import bisect
import html
import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.tokens import slices

# What is left open ends with the page, as in browsers, so that no part of a page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
# Some sites put the whole page into a form: what holds an article, and where forms end.
FORM_PARTS = re.compile(r"<(?:article|main|h1)\b|(</form\b)", re.I)
CLASS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that never hold an article's text.
SKIPPED = set("head title nav footer aside form button select dialog menu".split())
# Names by which sites mark parts that are not the article.
SIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|"
    r"footer|sidebar|complementary|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|social|related|"
    r"recommended|comments?|respond|replies|disqus)(?:$|[\s_-])", re.I)
# Whole names of such parts within an article, whose own parts may be named after what they tell of.
SIDE_NAME = re.compile(
    r"(?:(?:site|page|main|top|left|right|post|article|entry)[_-])?(?:ads?|advert\w*|sponsor(?:ed|s)?|promo|banner|menu|nav|navbar|"
    r"navigation|breadcrumbs?|footer|sidebar|complementary|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"
    r"shar(?:e|ing)|social|related|recommended|comments?|respond|replies|disqus)"
    r"(?:[_-](?:left|right|top|bottom|area|articles?|banner|bar|block|box|buttons?|container|form|icons?|inner|links?|list|nav|notice|"
    r"posts?|shar(?:e|ing)|signup|slot|stories|thread|unit|widget|wrap|wrapper|\d+))*", re.I)
CONTAINERS = set("html body main article section div header td table tbody tr blockquote ul ol dl center".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figure figcaption caption th thead tfoot".split()) | SKIPPED
# Containers that are parts of a text and do not lay a page out; tables do where their cells hold headings.
INNER = set("blockquote ul ol dl".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements whose ids are made from headings.
TITLED = HEADINGS | set("section a span dt".split())
VOID = set("br hr img input meta link area base col embed source track wbr".split())
# End tags that HTML lets pages leave out: a start tag ends these open elements, unless one of the others lies between.
ROWS = set("tbody thead tfoot".split())
CELLS = set("td th caption".split())
ITEM_BORDERS = BLOCKS - set("address div p li dt dd".split())
ENDED = {"li": ({"li"}, ITEM_BORDERS), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, ITEM_BORDERS)),
         **dict.fromkeys(("td", "th"), (CELLS, {"table", "tr"})), "tr": (CELLS | {"tr"}, {"table"}),
         **dict.fromkeys(ROWS, (CELLS | ROWS | {"tr"}, {"table"}))}
P_ENDS = BLOCKS - CELLS - ROWS - set("html head body title tr button select".split())
P_BORDERS = CELLS | {"button"}
COMMENTS = re.compile(r"(?:^|[_-])comments\Z", re.I)
HEAD_PARTS = set("html head title meta link base".split())
SHARE = 0.85
DEPTH = 512  # elements below that many others count as being in the last of these, as in browsers
HOST_PARTS = 32


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, str]]:
    """The text blocks of a page in order, without parts beside the article.

    Each has the path of the containers that lay the page out around it, and the tag of its heading or paragraph, if any.
    A path ends at the first list, quotation or table of data; a table whose cells hold headings lays
    the page out. A step of a path is a tag with its first class, whose digits are dropped so that
    numbered classes agree. Character references are decoded and white space becomes single spaces.
    """
    page = page or ""
    path: list[tuple[str, str, bool]] = []  # tag, step, whether the element is skipped
    found, text, hidden, at, kind = [], [], 0, 0, ""
    tables = set()  # paths of tables that hold headings
    opened: Counter = Counter()  # open elements by tag
    articles = 0
    form_parts = [(m.start(), not m[1]) for m in FORM_PARTS.finditer(page)] if re.search("<form", page, re.I) else []

    def close():
        if line := " ".join(html.unescape("".join(text)).split()):
            steps = tuple(s for t, s, _ in path[:DEPTH] if t in CONTAINERS)
            found.append((steps, line, kind))
            if kind in HEADINGS:
                tables.update(steps[:i] for i, s in enumerate(steps, 1) if _tag(s) == "table")
        text.clear()

    def end(tags, borders=frozenset()):
        """End the outermost open element of ``tags`` that lies in no ``borders`` within it, and all in it."""
        if not any(opened[tag] for tag in tags):
            return
        keep = len(path)
        for i in range(len(path) - 1, -1, -1):
            if path[i][0] in tags:
                keep = i
            elif path[i][0] in borders:
                break
        leave(keep)

    def leave(keep: int):
        nonlocal hidden
        hidden -= sum(h for _, _, h in path[keep:])
        opened.subtract(t for t, _, _ in path[keep:])
        del path[keep:]

    for m in TOKEN.finditer(page):
        if not hidden:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS:
            close()
            kind = tag if (tag == "p" or tag in HEADINGS) and not m[2] else ""
        if tag and not m[2]:
            if path and path[-1][0] == "head" and tag not in HEAD_PARTS:
                end({"head"})
            if tag in P_ENDS:
                end({"p"}, P_BORDERS)
            if tag in ENDED:
                end(*ENDED[tag])
        if not tag or tag in VOID:
            continue
        if m[2]:
            if opened[tag]:
                leave(next(i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag))
            continue
        named = [(name.lower(), "".join(values)) for name, *values in CLASS.findall(m[4])]
        within = opened["article"] + opened["main"] > 0
        if tag == "form":
            part = bisect.bisect(form_parts, (m.end(),))
            skip = part == len(form_parts) or not form_parts[part][1]
        elif tag == "article":  # comments are articles too, in the first one or behind it
            skip = articles > 0 and _beside(tag, named, True)
            articles += 1
        else:
            skip = (tag in SKIPPED or tag == "header" and not within
                    or tag not in ("html", "body", "main") and _beside(tag, named, within))
        if tag in BLOCKS or skip:
            names = " ".join(value for _, value in named).split()
            first = re.sub(r"\d+", "", names[0]) if names else ""
            path.append((tag, f"{tag}.{first}" if first else tag, skip))
            hidden += skip
            opened[tag] += 1
    if not hidden:
        text.append(page[at:])
    close()
    inner = lambda steps, i: (tag := _tag(steps[i])) in INNER or tag == "table" and steps[:i + 1] not in tables
    ends = {p: next((i for i in range(len(p)) if inner(p, i)), len(p)) for p in {p for p, _, _ in found}}
    return [(p[:ends[p]], line, kind) for p, line, kind in found]


def _beside(tag: str, named: list[tuple[str, str]], within: bool) -> bool:
    """Whether its class, id or role marks an element as no part of the article; ``within`` says that it lies in one."""
    titled = tag in TITLED or any(kind == "class" and "section" in value.split() for kind, value in named)
    names = " ".join(value for kind, value in named if not (titled and kind == "id"))
    if within or tag in HEADINGS:
        return any(SIDE_NAME.fullmatch(name) or COMMENTS.search(name) for name in names.split())
    return bool(SIDE.search(names))


def _tag(step: str) -> str:
    return step.partition(".")[0]


def own_path(found: list[tuple[tuple[str, ...], str, str]]) -> str:
    """The deepest path whose containers hold most of a page's text; empty for a page without text.

    Every container scores the characters of all blocks in it.
    """
    score, own = Counter(), Counter()
    for path, line, _ in found:
        own[path] += len(line)
    for path, n in own.items():
        for depth in range(1, len(path) + 1):
            score[path[:depth]] += n
    enough = SHARE * sum(len(line) for _, line, _ in found)
    best = max((p for p, n in score.items() if n >= enough), key=lambda p: (len(p), score[p], p), default=())
    return "/".join(best)


def widened(steps: tuple[str, ...], found: list[tuple[tuple[str, ...], str, str]]) -> tuple[str, ...]:
    """The container around ``steps`` that holds the whole article of a page.

    That is the outermost article or main element; without one, the outermost container with text of
    its own beside the containers in it, where loose text of the body, such as a link to skip the menu,
    does not count. If no h1 is in there, it is widened to hold the page's h1 too.
    """
    kinds = {(path, kind) for path, _, kind in found}
    end = next((i for i, s in enumerate(steps, 1) if _tag(s) in ("article", "main")), None)
    if end is None:
        end = min((len(p) for p, kind in kinds if p == steps[:len(p)] and (kind or p and _tag(p[-1]) not in ("html", "body"))),
                  default=len(steps))
    heads = [p for p, kind in kinds if kind == "h1"]
    if not any(p[:end] == steps[:end] for p in heads):
        end = min((len(os.path.commonprefix([p, steps[:end]])) for p in heads), default=end)
    return steps[:end]


def main_text(page: str | None, path: str | None) -> str:
    """The blocks of the article around ``path``, one per line; around the page's own path if it has no text there."""
    found = blocks(page)
    for wanted in (path, own_path(found)):
        steps = tuple(wanted.split("/")) if wanted else ()
        if wanted is not None and any(p[:len(steps)] == steps for p, _, _ in found):
            steps = widened(steps, found)
            return "\n".join(line for p, line, _ in found if p[:len(steps)] == steps)
    return ""


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of each page, around the path that most pages of its host chose.

    A null or empty page has an empty text. Pages without a host vote together. Ties between paths go
    to the one with more text, then to the first by name. Each row gives one row, repeated or not.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    named = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches):
        for batch in batches:
            for part in slices(batch):
                votes = []
                for name, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if found := blocks(page):
                        votes.append((name, own_path(found), sum(len(line) for _, line, _ in found)))
                columns = list(zip(*votes)) or [(), (), ()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                      ["host", "path", "chars"])

    votes = (named.select("host", "html").mapInArrow(vote, "host string, path string, chars long")
             .groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("chars").alias("chars")))
    # Stored, so that Spark knows the size of the table of hosts and moves no page where it is small.
    winners = stored(votes.groupBy("host").agg(
        F.min_by("path", F.struct(-F.col("pages"), -F.col("chars"), "path")).alias("path")), "host-paths")

    def read(batches):
        for batch in batches:
            for part in slices(batch):
                texts = [main_text(*row) for row in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.record_batch([*part.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    # A host with many pages is dealt over several tasks; its one path goes to each.
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int")
    everywhere = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (named.withColumn("part", part).join(everywhere, ["host", "part"], "left").select("page_id", "url", "html", "path")
            .mapInArrow(read, f"page_id {kinds['page_id']}, url string, text string"))


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
