"""Main text of web pages: what a host repeats on its pages is not the article.

The text of a page splits into blocks.  Those inside ``article`` or ``main``
belong to the article.  Of the others, menus, headers, footers, notices, adverts,
forms and comments go by their markup.  Blocks that the markup leaves open go if
they repeat: whole blocks in a row, ``RUN`` words or more together, that another
page of the host has too.  They are found in a suffix array over the blocks of all
pages of a host: in sorted order, the longest beginning that a suffix shares with
another page is the one it shares with its nearest neighbour from another page.
Spark sorts the array into ranges of bounded size, so that no host has to fit in one task.
Text that pages share because one is a copy of the other, or quotes it, stays: copies
do not tell what is boilerplate, nor do quotations within a block or a ``blockquote``.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.config import ensure_checkpoint_dir, new_folder
from sluice.llm.common import broadcast_if_small

#: Words that a repeated run of blocks has at least.
RUN = 8
#: Share of a page's words above which text found on other pages too makes it a copy.
COPY = 0.9
#: Suffixes that one task of the sorted array holds, about.
RANGE = 200_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?![\w:-])[^>]*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)(?![\w:-])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z|(?=<))"
    r"|</?[a-zA-Z][^<>]*+\Z",
    re.S | re.I,
)
#: Elements that do not break a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, roles and class or id words of everything beside the article.
ASIDE = set("nav header footer aside head button select dialog menu".split())
ROLES = re.compile(r"role\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)", re.I)
NAMES = re.compile(r"(?<![\w-])(class|id)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements that hold other blocks, and headings, whose names only repeat their text.
CONTAINERS = set("div section ul ol dl table td center figure".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Not before or after these: ``no-sidebar`` and ``menu-open`` tell the state of a page.
STATE = r"(?<![a-z])(?<![^a-z]no-)(?<![^a-z]has-)(?<![^a-z]with-)(?<![^a-z]without-)(?:%s)(?![a-z]|-(?:open|closed)(?![a-z]))"
#: Adverts, comments and links to other pages: articles in them are never the page's own.
OTHERS = (
    "ads?|adverts?|advertisements?|advertising|sponsored|promo|comments?|comment-list|respond|replies|disqus|related|recommended"
)
FOREIGN = re.compile(STATE % OTHERS, re.I)
MARKED = re.compile(
    STATE % (
        OTHERS + "|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|cookies?|consent|notice|notification"
        "|banner|popup|modal|newsletter|subscribe|signup|login|social|share|sharing|widget"
    ),
    re.I,
)
#: Names that the head of an article shares with that of a page.
HEAD = re.compile("header|masthead", re.I)


def telling_names(element: str, attributes: str, inside: bool) -> str:
    """Class and id words by which an element may be judged, with a space before each.

    Generators make ids and classes from an article's own words (``related-work``, ``share-price``).  So within an
    article (``inside``), compound names tell something only as the class of a container, and headings have none.
    """
    found = [""]
    for kind, value in NAMES.findall(attributes) if element not in HEADINGS else ():
        compound = element in CONTAINERS and not inside or kind.lower() == "class" and (element in CONTAINERS or not inside)
        found += [word for word in value.strip("\"'").split() if compound or word.isalpha()]
    return " ".join(found)


def blocks(html: str | None) -> list[tuple[str, str]]:
    """Text blocks in page order, each with its place: ``main``, ``open`` or ``aside``.

    Character references are decoded, white space becomes single spaces, empty blocks are left out.
    Forms and wrappers judged by their name are ``aside``, but may hold the page's article: ``main`` in them counts
    always, ``article`` if none stands outside and those of the wrapper are longer than all other text.
    A form that holds all text of a page is the page's frame, and its text ``open``.
    """
    html = html or ""
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    piece: list[str] = []
    place, at, wrappers = "open", 0, 0
    forms: set[str] = set()

    def close() -> None:
        text = " ".join(entities.unescape("".join(piece)).split())
        piece.clear()
        if text:
            out.append((place, text))

    for tag in MARKUP.finditer(html):
        piece.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            piece.append(" ")
        if name in VOID:
            continue
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is None:
                continue
            new = stack[depth][1]
            del stack[depth:]
        else:
            stack.append((name, place))
            new, inside = place, place.startswith("article")
            named = telling_names(name, tag[4], inside or place == "main")
            if inside or place == "main":
                named = HEAD.sub("", named)
            head = name == "header" and (inside or place == "main")
            if place == "aside" or name in ASIDE and not head or ROLES.search(tag[4]):
                new = "aside"
            elif name == "form" or name not in ("body", "html", "article", "main") and MARKED.search(named):
                wrappers += 1
                new = "aside" if inside or FOREIGN.search(named) else f"wrapper {wrappers}"
                if name == "form":
                    forms.add(new)
            elif name == "main" and not inside or name == "blockquote" and place == "open":
                new = "main"
            elif name == "article" and not inside:
                new = place.replace("wrapper", "article") if place.startswith("wrapper") else "article"
        if new != place:
            close()
            place = new
    piece.append(html[at:])
    close()
    sizes: dict[str, int] = {}
    for p, text in out:
        sizes[p] = sizes.get(p, 0) + len(text)
    held = max((p for p in sizes if p.startswith("article ")), key=sizes.__getitem__, default="")
    if "article" in sizes or sizes.get(held, 0) <= sizes.get("open", 0) + sizes.get("main", 0):
        held = "article"
    frame = next((p for p in sizes if p in forms - {"aside"}), "") if not {"open", "main", "article", held} & set(sizes) else ""
    places = {"article": "main", held: "main", "main": "main", "open": "open", frame: "open"}
    return [(places.get(p, "aside"), text) for p, text in out]


def digest(text: str, size: int) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=size).digest()


def code(text: str) -> int:
    return int.from_bytes(digest(text, 8), "big", signed=True)


def kept_blocks(host: str, html: str | None) -> tuple[bytes, list[str], list[str]]:
    """Blocks that the markup does not rule out: a digest of them all and the host, their places and their texts."""
    found = [b for b in blocks(html) if b[0] != "aside"]
    return digest("\n".join([host, *(f"{p} {t}" for p, t in found)]), 16), [p for p, _ in found], [t for _, t in found]


def page_suffixes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block of pages with text that the markup leaves open: the page's suffix from that block on.

    A suffix is the host's code and those of the blocks, with their ``sizes`` in words.  It ends once the blocks after its first
    one hold ``RUN`` words: what repeats beyond is found from the next blocks.  ``loose`` of its first blocks lie outside the article.
    """
    for rows in parts:
        out = []
        for host, html in zip(rows["host"], rows["html"]):
            page, places, texts = kept_blocks(host, html)
            if "open" not in places:
                continue
            codes, sizes, site = [code(t) for t in texts], [len(t.split()) for t in texts], code(host)
            for at in range(len(texts)):
                end = at + 1
                while end < len(texts) and sum(sizes[at + 1 : end]) < RUN:
                    end += 1
                loose = next((i for i, p in enumerate(places[at:end]) if p == "main"), end - at)
                out.append((page, sum(sizes), at, [site, *codes[at:end]], sizes[at:end], loose))
        yield pd.DataFrame(out, columns=["page", "words", "at", "suffix", "sizes", "loose"])


def common_start(a: list[int], b: list[int]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def shared_starts(suffixes: list, pages: list[bytes], tells: list[bool]) -> list[int]:
    """Per suffix in sorted order: the length of its longest start that two telling pages have, its own page included."""
    near: list[dict[bytes, int]] = [{} for _ in suffixes]
    for order in (range(len(suffixes)), range(len(suffixes) - 1, -1, -1)):
        last: list[tuple[bytes, int]] = []  # the two telling pages met last, with the start shared since
        before = None
        for i in order:
            if before is not None:
                same = common_start(suffixes[before], suffixes[i])
                last = [(page, min(length, same)) for page, length in last]
            for page, length in last:
                near[i][page] = max(length, near[i].get(page, 0))
            if tells[i]:
                near[i][pages[i]] = len(suffixes[i])
                last = [(pages[i], len(suffixes[i])), *(p for p in last if p[0] != pages[i])][:2]
            before = i
    return [sorted(found.values())[-2] if len(found) > 1 else 0 for found in near]


def outermost(rows: pd.DataFrame) -> pd.DataFrame:
    """The first suffixes of two different telling pages, in the order given."""
    return rows[rows["tells"]].drop_duplicates("page").head(2)


def repeated(suffixes: DataFrame) -> DataFrame:
    """Per page: the blocks (``spots``) in rows of ``RUN`` words or more that two telling pages have, and their words.

    ``suffixes`` are sorted into ranges of about ``RANGE`` rows.  A range sees the nearest suffixes of two pages on
    either side of it; those four rows per range are all that passes through the driver.
    """
    columns = ["page", "words", "at", "suffix", "sizes", "tells"]
    ranges = suffixes.count() // RANGE + 1
    array = suffixes.select(*columns).repartitionByRange(ranges, "suffix", "page", "at").sortWithinPartitions("suffix", "page", "at")
    array = array.withColumn("part", F.spark_partition_id()).checkpoint()

    def ends(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for rows in parts:
            first = outermost(rows if first is None else pd.concat([first, rows]))
            last = outermost(rows[::-1] if last is None else pd.concat([rows[::-1], last]))
        if first is not None:
            yield pd.concat([first.assign(side=0), last.assign(side=1)])[["part", "side", "page", "suffix"]]

    edges = array.mapInPandas(ends, "part int, side int, page binary, suffix array<long>").collect() if ranges > 1 else []

    ends_of: dict[tuple[int, int], list] = {}
    for e in edges:
        ends_of.setdefault((e.part, e.side), []).append((e.suffix, bytes(e.page)))

    def beside(part: int, side: int) -> list[tuple[list[int], bytes]]:
        """Nearest suffixes of two telling pages before (1) or after (0) a range, nearest first."""
        found: dict[bytes, list[int]] = {}
        step = -1 if side else 1
        at = part + step
        while 0 <= at < ranges and len(found) < 2:
            for suffix, page in sorted(ends_of.get((at, side), []), reverse=bool(side)):
                found.setdefault(page, suffix)
            at += step
        return [(suffix, page) for page, suffix in found.items()][:2]

    around = {part: (beside(part, 1)[::-1], beside(part, 0)) for part in range(ranges)}

    def covered(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(parts)
        if not held:
            return
        rows = pd.concat(held)
        before, after = around.get(int(rows["part"].iloc[0]), ([], []))
        lists = [s for s, _ in before] + [s.tolist() for s in rows["suffix"]] + [s for s, _ in after]
        pages = [p for _, p in before] + [bytes(p) for p in rows["page"]] + [p for _, p in after]
        tells = [True] * len(before) + rows["tells"].tolist() + [True] * len(after)
        lengths = shared_starts(lists, pages, tells)[len(before) :]
        out = []
        for page, words, at, sizes, length in zip(rows["page"], rows["words"], rows["at"], rows["sizes"], lengths):
            if length > 1 and sum(sizes[: length - 1]) >= RUN:
                out += [(page, words, at + i, sizes[i]) for i in range(length - 1)]
        yield pd.DataFrame(out, columns=["page", "words", "at", "size"])

    spots = array.mapInPandas(covered, "page binary, words long, at int, size int").distinct()
    return spots.groupBy("page", "words").agg(F.sum("size").alias("shared"), F.collect_list("at").alias("spots"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Article text of every page, blocks joined by line feeds; empty for NULL, empty and article-free pages.

    Pages of a host with the same text count as one, rows with equal ids as separate pages.
    The suffixes of pages with text outside an article are kept in a new folder of the shared one.
    Returns ``key``, ``url``, ``text`` and ``n_chars`` (code points).
    """

    def split(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, texts in parts:
            yield pd.DataFrame([kept_blocks(h, t) for h, t in zip(hosts, texts)], columns=["page", "place", "block"])

    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))
    folder = new_folder(spark, "page-suffixes")
    found = pages.select(host.alias("host"), F.col(html).alias("html"))
    schema = "page binary, words long, at int, suffix array<long>, sizes array<int>, loose int"
    found.mapInPandas(page_suffixes, schema).dropDuplicates(["page", "at"]).write.parquet(folder)
    found = spark.read.parquet(folder)
    copies = repeated(found.withColumn("tells", F.lit(True))).where(F.col("shared") > COPY * F.col("words"))
    loose = found.where("loose > 0").withColumn("suffix", F.slice("suffix", F.lit(1), F.col("loose") + 1))
    loose = loose.join(copies.select("page", F.lit(False).alias("tells")), "page", "left").withColumn("tells", F.coalesce("tells", F.lit(True)))
    boilerplate = broadcast_if_small(repeated(loose).select("page", "spots"), 100_000)
    parsed = F.pandas_udf(split, "page binary, place array<string>, block array<string>")(host, F.col(html))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), parsed.alias("b")).select("id", "url", "b.*")
    stays = lambda text, at: (F.col("place")[at] == "main") | ~F.array_contains(F.coalesce("spots", F.array().cast("array<int>")), at)
    rows = rows.join(boilerplate, "page", "left").withColumn("text", F.array_join(F.filter("block", stays), "\n"))
    return rows.select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
