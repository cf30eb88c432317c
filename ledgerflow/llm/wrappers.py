"""Main text of web pages, by a wrapper that all pages of the same host share."""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import record_batch, stored, table
from ledgerflow.sources.tables import read_table

LEAST_PAGES = 3         # pages that show a text before it can count as constant

# No tag reaches past the next "<" outside quotes, so unfinished ones cost no long search.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)> | <(/?)([a-z][^\s/<>]*)([^<>]*)> | <[!?/][^<>]*>
      | ([^<]+|<)""", re.S | re.I | re.X)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that hold others; only these make up the path of a text.
CONTAINERS = frozenset("""html head body main article section div nav header footer aside form ul ol dl table
    blockquote figure details dialog menu fieldset button select""".split())
# Elements that run on within a block of text.
INLINE = frozenset("""a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr""".split())
# Containers that look like no part of an article, by element and by word of a class, id or role.
SIDE_ELEMENTS = frozenset("head nav header footer aside form menu dialog button select fieldset".split())
SIDE_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter
    notice notices popup promo promoted related respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
# Words that only say where or how such a part is shown.
PLAIN_WORDS = frozenset("""area bar block bottom box button buttons container group inline inner left links list outer
    panel right section top widget wrap wrapper""".split())
# Elements that are side matter even if they hold most of the text, as beside a very short article.
ALWAYS_SIDE = frozenset("nav footer menu dialog button select".split())
# Elements that hold the article whatever their labels say, and labels that tell what a container has beside it.
WHOLE = frozenset("html body main article".split())
LAYOUT = re.compile(r"(?:.*[^a-z])?(?:has|with|without|no)[^a-z]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption figcaption summary".split())


class Container(NamedTuple):
    """An element that holds others. ``slot`` names its place in the wrapper: the same for all containers with equal steps
    from the root, on any page."""

    parent: int
    name: str
    step: str
    slot: int
    side: bool


class Block(NamedTuple):
    container: int
    heading: bool
    text: str


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, text)`` of each tag and text; kind is ``open``, ``close`` or ``text``."""
    for match in TOKEN.finditer(page):
        text = match[8]
        if text is not None:
            yield "text", "", text
        elif name := match[3] or match[6]:
            yield "close" if match[2] or match[5] else "open", name.lower(), match[4] or match[7] or ""


def step(name: str, attributes: str, in_article: bool) -> str:
    """A container as part of a path: its element, and the words of its labels that point to side matter.

    Other labels are left out, as many differ from page to page. Within an article, a label counts only if it says nothing
    else: a section "social-history" is part of the article, a box "social-links" is not.
    """
    if not attributes or name in WHOLE:
        return name
    words: set[str] = set()
    for values in LABEL.findall(attributes):
        labels = [label for label in "".join(values).lower().split() if not LAYOUT.match(label)]
        own = {word for label in labels for word in re.split(r"[^a-z]+", label) if word}
        if not in_article or own <= SIDE_WORDS | PLAIN_WORDS:
            words |= own & SIDE_WORDS
    return ".".join([name, *sorted(words)])


def key(*parts: str | int) -> int:
    """A 64-bit hash of a place in the wrapper, or of a text in it."""
    digest = hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def parse(page: str) -> tuple[list[Container], list[Block]]:
    """The containers of a page in the order they open, the page itself first, and its blocks of text.

    References are decoded, white space becomes single spaces. An end tag closes the elements left open inside its own; one
    that nothing opened has no effect. A header within an article belongs to it.
    """
    containers, found, held = [Container(-1, "", "", 0, False)], [], []
    path, depth, articles, heading = [0], defaultdict(int), 0, False

    def finish() -> None:
        if held and (text := " ".join(html.unescape("".join(held)).split())):
            found.append(Block(path[-1], heading, text))
        held.clear()

    for kind, name, text in tokens(page):
        if kind == "text":
            held.append(text)
        elif name not in INLINE:
            finish()
            if name in HEADINGS:
                heading = kind == "open"
            elif name in CONTAINERS and kind == "open":
                own = step(name, text, articles > 0)
                side = "." in own or name in SIDE_ELEMENTS and not (name == "header" and depth["article"])
                containers.append(Container(path[-1], name, own, key(containers[path[-1]].slot, own), side))
                path.append(len(containers) - 1)
                depth[name] += 1
                articles += name in ("article", "main")
                heading = False
            elif name in CONTAINERS and depth[name]:
                while True:
                    closed = containers[path.pop()].name
                    depth[closed] -= 1
                    articles -= closed in ("article", "main")
                    if closed == name:
                        break
                heading = False
    finish()
    return containers, found


def amounts(containers: list[Container], blocks: list[Block]) -> list[int]:
    """Characters of text in each container, those in inner ones included."""
    sums = [0] * len(containers)
    for block in blocks:
        sums[block.container] += len(block.text)
    for i in range(len(containers) - 1, 0, -1):
        sums[containers[i].parent] += sums[i]
    return sums


def article_blocks(containers: list[Container], blocks: list[Block], content: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks that are not side matter.

    A container that looks like side matter is none if it holds most of the page's text, or if it is the largest in a
    slot of ``content``; elements for navigation, footers and controls always are.
    """
    sums = amounts(containers, blocks)
    largest: dict[int, int] = {}
    for i, x in enumerate(containers):
        if x.slot in content and (x.slot not in largest or sums[i] > sums[largest[x.slot]]):
            largest[x.slot] = i
    kept = [True] * len(containers)
    for i, x in enumerate(containers[1:], 1):
        own = x.name not in ALWAYS_SIDE and (2 * sums[i] > sums[0] or largest.get(x.slot) == i)
        kept[i] = kept[x.parent] and (not x.side or own)
    return [block for block in blocks if kept[block.container]]


def main_text(page: str, content: frozenset[int], constant: frozenset[int]) -> str:
    """The text of a page without side matter and constant texts.

    A page that consists mostly of constant texts is a copy of others, and keeps them.
    """
    containers, blocks = parse(page)
    kept = article_blocks(containers, blocks, content)
    own = [b for b in kept if b.heading or key(containers[b.container].slot, b.text) not in constant] if constant else kept
    size = lambda some: sum(len(b.text) for b in some)
    return " ".join(b.text for b in (own if 2 * size(own) >= size(kept) else kept))


def host_slots(pages: DataFrame) -> DataFrame:
    """The wrappers of all hosts: a row per ``host, slot`` with ``parent, step, pages, times, blocks, held, total``, and a row per
    ``text`` that several pages show in a slot.

    Pages align where their containers have equal steps from the root on. Where they differ, a slot that only some pages have
    is optional, one that a page has several ``times`` is repeated, and texts become text slots unless most pages repeat
    them. Each page adds to the sums of its own slots, so Spark aligns the pages of a host in parts, and a host with most
    of the pages is no more work for any one task. Pages of equal content count once.
    """
    types = {"host": pa.string(), "page": pa.int64(), "slot": pa.int64(), "text": pa.int64(), "parent": pa.int64(), "step": pa.string(),
             "times": pa.int64(), "blocks": pa.int64(), "held": pa.int64(), "total": pa.int64()}

    def seen(batches):
        for batch in batches:
            out = []
            for host, page in zip(*(column.to_pylist() for column in batch.columns)):
                containers, blocks = parse(page)
                sums, own = amounts(containers, blocks), key(page)
                times, largest, texts = defaultdict(int), defaultdict(int), defaultdict(int)
                for i, x in enumerate(containers):
                    times[x.slot] = max(times[x.slot], 1) if i == 0 else times[x.slot] + 1
                    largest[x.slot] = max(largest[x.slot], sums[i])
                for block in blocks:
                    texts[containers[block.container].slot] += 1
                first = {x.slot: x for x in reversed(containers)}
                out += [(host, own, slot, None, containers[x.parent].slot if x.parent >= 0 else None, x.step, times[slot], texts[slot],
                         largest[slot] if x.side else 0, sums[0]) for slot, x in first.items()]
                shown = {(containers[b.container].slot, b.text) for b in article_blocks(containers, blocks) if not b.heading}
                out += [(host, own, slot, key(slot, text), None, None, 0, 0, 0, 0) for slot, text in shown]
            yield record_batch(out, types)

    names = "host string, page bigint, slot bigint, text bigint, parent bigint, step string, times bigint, blocks bigint, held bigint, total bigint"
    counts = (pages.select(host_of().alias("host"), "html").where("html <> ''").mapInArrow(seen, names)
              .dropDuplicates(["host", "page", "slot", "text"]).groupBy("host", "slot", "text")
              .agg(F.count("*").alias("pages"), F.max("parent").alias("parent"), F.max("step").alias("step"), F.max("times").alias("times"),
                   F.max("blocks").alias("blocks"), F.sum("held").alias("held"), F.sum("total").alias("total")))
    return stored(counts.where(F.col("text").isNull() | (F.col("pages") >= LEAST_PAGES)), "slots")


def article_slots(wrappers: DataFrame) -> DataFrame:
    """``host, content, constant``: what the wrapper of each host says about its pages' text, for hosts where it says any.

    ``content`` has the slots that look like side matter but hold most of the text of the pages that have them;
    ``constant`` the texts that more than half of the pages with their slot repeat.
    """
    slots = wrappers.where("text is null")
    texts = wrappers.where("text is not null").select("host", "slot", "text", F.col("pages").alias("shown"))
    constant = (texts.join(slots.select("host", "slot", "pages"), ["host", "slot"]).where("2 * shown > pages")
                .select("host", F.lit(None).cast("bigint").alias("content"), F.col("text").alias("constant")))
    content = slots.where("2 * held > total").select("host", F.col("slot").alias("content"), F.lit(None).cast("bigint").alias("constant"))
    return (constant.union(content).groupBy("host")
            .agg(F.collect_list("content").alias("content"), F.collect_list("constant").alias("constant")))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: each host's wrapper in the notation of regular expressions, to look at.

    ``(...)?`` is optional, ``(...)+`` repeated, ``#text`` a text slot. Slots of one parent are in no special order.
    """
    def expression(host, rows):
        slots = {r["slot"]: r for r in rows.to_pylist()}
        inner = defaultdict(str)
        depth = lambda slot: 0 if slots[slot]["parent"] is None else depths[slots[slot]["parent"]] + 1
        depths, rest = {}, list(slots)
        while rest:                                     # parents before children
            ready = [s for s in rest if slots[s]["parent"] is None or slots[s]["parent"] in depths]
            depths |= {s: depth(s) for s in ready}
            rest = [s for s in rest if s not in depths] if ready else []
        for slot in sorted(depths, key=lambda s: (-depths[s], slots[s]["step"], s)):
            r = slots[slot]
            text = "(#text)+" if r["blocks"] > 1 else "#text" if r["blocks"] else ""
            if r["parent"] is None:
                return table([(host[0].as_py(), text + inner[slot])], {"host": pa.string(), "wrapper": pa.string()})
            own = f"<{r['step']}>{text}{inner[slot]}</{r['step']}>"
            own = f"({own})+" if r["times"] > 1 else own
            inner[r["parent"]] += f"({own})?" if r["pages"] < slots[r["parent"]]["pages"] else own

    return (host_slots(pages).where("text is null").select("host", "slot", "parent", "step", "pages", "times", "blocks")
            .groupBy("host").applyInArrow(expression, "host string, wrapper string"))


def host_of():
    """The host of column ``url``; empty if it names none."""
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    The whole page is read. A null or empty page has an empty text; pages without a host count as one host.
    What the hosts' pages have in common is stored first, so that Spark joins it by its true size.
    """
    slots = stored(article_slots(host_slots(pages)), "host_slots")
    rows = (pages.select("page_id", "url", "html", host_of().alias("host")).join(slots, "host", "left")
            .select("page_id", "url", "html", "content", "constant"))
    types = {"page_id": pa.int64(), "url": pa.string(), "text": pa.string(), "n_chars": pa.int64()}

    def extracted(batches):
        for batch in batches:
            out = []
            for page_id, url, page, content, constant in zip(*(column.to_pylist() for column in batch.columns)):
                text = main_text(page or "", frozenset(content or ()), frozenset(constant or ()))
                out.append((page_id, url, text, len(text)))
            yield record_batch(out, types)

    return rows.mapInArrow(extracted, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
