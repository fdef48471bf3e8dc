"""Main text of web pages by a site style tree.

The pages of a host are laid over each other: nodes at the same place in their
element trees become one node of the host's style tree.  What a template repeats has few
different contents and few different arrangements there, while an article differs
from page to page.  A node's importance joins the entropy of both with what
its markup says it is for, and branches of low importance are cut from every page.
"""

from __future__ import annotations

import html as markup
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved, text_batches

LEAST_IMPORTANCE = 0.5
# How far the markup's own purpose counts against the entropy of the style tree.
PURPOSE_WEIGHT = 0.4
# Characters outside links from which a branch can be what its page is about, whatever its name says.
LONG_TEXT = 200

# Elements whose contents are no text of the page.
UNSEEN = {name: re.compile(rf"</{name}\s*+>", re.I) for name in
          "title script style noscript template svg math iframe object textarea select button canvas audio video".split()}
# Elements that hold no others. The end of a head may be left out, and all that it holds is unseen by itself.
VOID = set("area base br col embed head hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var".split())
MAIN = set("article main".split())
TEMPLATE = set("nav footer aside form menu dialog".split())
COMMENT_WORDS = set("comment comments reply replies respond disqus".split())
# Words in a class, id or role that name parts of a template.
TEMPLATE_WORDS = set(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "alert popup modal newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs pagination "
    "sidebar widget complementary footer contentinfo related recommended share sharing social search toolbar".split()) | COMMENT_WORDS
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def node_name(tag: str, attributes: str, inside_main: bool, inside_template: bool) -> tuple[str, float | None]:
    """A node's name in the style tree and its purpose: 1 main text, 0 template, -1 readers' comments, None as around it."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split() if "=" in attributes else []
    words = {w for n in names if not n.startswith(("has-", "with-", "no-")) for w in re.split(r"[^a-z]+", n)}
    name = ".".join([tag, *(re.sub(r"\d+", "0", n).replace("/", "") for n in names)])
    if tag in MAIN:
        # Comments and teasers are often articles too, and say so.
        return name, None if inside_template and words & TEMPLATE_WORDS else 1.0
    if tag in ("html", "body"):
        return name, None
    header = tag == "header" or not words.isdisjoint(("header", "masthead"))
    if tag in TEMPLATE or words & TEMPLATE_WORDS or header and not inside_main:
        return name, -1.0 if words & COMMENT_WORDS else 0.0
    return name, None


def tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Tags in order: start, end, slash of an end tag, name and attributes; unseen elements whole and without a name.

    Of an unseen element that is never closed only the tag is left out, unless it holds code.
    """
    at, unclosed = 0, set()
    while tag := TAG.search(page, at):
        at, name = tag.end(), (tag[2] or "").lower()
        if name in UNSEEN and not tag[1]:
            if not (name in ("svg", "math") and tag[3].endswith("/>")):
                end = None if name in unclosed else UNSEEN[name].search(page, at)
                if end:
                    at = end.end()
                else:
                    unclosed.add(name)
                    at = len(page) if name in ("script", "style") else at
            name = ""
        yield tag.start(), at, tag[1] or "", name, tag[3] or ""


def blocks(page: str) -> list[tuple[str, float, str, int]]:
    """The blocks of text of a page in order: path, purpose (0.5 unknown), text, characters inside links.

    Where all text lies in elements named as templates, the name does not count for the
    one that holds most of it, such as a form around the whole page.  Comments stay comments.
    """
    found = list(named_blocks(page))
    held: defaultdict[tuple[int, float], int] = defaultdict(int)
    for _, _, text, linked, templates in found:
        for element in templates:
            held[element] += len(text) - linked
    least = max(LONG_TEXT, sum(len(text) - linked for _, _, text, linked, _ in found) / 2)
    wrappers: set[tuple[int, float]] = set()

    def around(templates: tuple[tuple[int, float], ...]) -> list[tuple[int, float]]:
        return [e for e in templates if e not in wrappers]

    while all(around(templates) or len(text) == linked for _, _, text, linked, templates in found):
        outermost = {around(templates)[0] for *_, templates in found if around(templates)}
        widest = max(outermost, key=held.__getitem__, default=None)
        if widest is None or widest[1] < 0 or held[widest] <= least:
            break
        wrappers.add(widest)
    return [(path, 0.0 if around(templates) else purpose, text, linked) for path, purpose, text, linked, templates in found]


def named_blocks(page: str) -> Iterator[tuple[str, float, str, int, tuple[tuple[int, float], ...]]]:
    """As ``blocks``, with the purpose outside templates and the places of the elements around that are named as templates."""
    # Open elements: tag, path, purpose, templates around.
    stack: list[tuple[str, str, float, tuple[tuple[int, float], ...]]] = [("", "", 0.5, ())]
    text: list[str] = []
    links = linked = at = 0

    def flush() -> Iterator[tuple[str, float, str, int, tuple[tuple[int, float], ...]]]:
        if joined := " ".join("".join(text).split()):
            yield stack[-1][1], stack[-1][2], joined, min(linked, len(joined)), stack[-1][3]
        text.clear()

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    for start, end, slash, name, attributes in chain(tags(page), [(len(page), len(page), "", "", "")]):
        if start > at:
            piece = markup.unescape(page[at:start])
            text.append(piece)
            linked += len(piece) if links else 0
        at = end
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if slash else 1
            if "=" not in attributes or node_name(name, attributes, False, False)[1] is None:
                if not (slash and any(t == name for t, *_ in stack)):
                    continue
        yield from flush()
        linked = 0
        if slash:
            close((name,))
        elif name not in VOID:
            if name == "li":
                close(("li",), ("ul", "ol", "menu"))
            elif name in ("td", "th", "tr"):
                close(("td", "th") if name != "tr" else ("tr",), ("table", "tr") if name != "tr" else ("table",))
            elif name in ("dt", "dd"):
                close(("dt", "dd"), ("dl",))
            elif name not in INLINE:
                close(("p",), ("div", "section", "article", "td", "li", "body"))
            _, path, purpose, templates = stack[-1]
            own, said = node_name(name, attributes, purpose == 1 and not templates, bool(templates))
            if said == 1:
                purpose, templates = said, ()
            elif said is not None:
                templates = (*templates, (start, said))
            stack.append((name, f"{path}/{own}", purpose, templates))
    yield from flush()


def host_of(url: str | Column = "url") -> Column:
    """The host of an address in lower case, empty when there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and node: hashes of the text below it and of how that is arranged."""
    for batch in text_batches(batches):
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist()):
            nodes: defaultdict[str, list] = defaultdict(lambda: [0.0, [], [], 0, 0])
            for path, purpose, text, linked in blocks(page):
                digest, end = xxhash.xxh64_digest(text.encode()), len(path)
                while end > 0:
                    node = nodes[path[:end]]
                    # A branch is for what the best part of it is for.
                    node[0] = max(node[0], purpose)
                    node[1].append(digest)
                    node[2].append(path[end:])
                    node[3] += len(text)
                    node[4] += linked
                    end = path.rfind("/", 0, end)
            rows += [(host, path, purpose, xxhash.xxh64_intdigest(b"".join(texts)) >> 1,
                      xxhash.xxh64_intdigest("\n".join(styles).encode()) >> 1, chars, linked)
                     for path, (purpose, texts, styles, chars, linked) in nodes.items()]
        types = [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["host", "path", "purpose", "text", "style", "chars", "linked"])


def style_tree(pages: DataFrame) -> DataFrame:
    """The merged nodes of every host: ``host``, ``path`` and ``importance`` from 0 to 1.

    ``pages`` has ``host`` and ``html``.  The entropy of n equal things is 0 and
    that of n different ones 1; a node seen once counts as different.
    """
    seen = pages.select("host", F.coalesce("html", F.lit("")).alias("text")).mapInArrow(
        _nodes, "host string, path string, purpose double, text bigint, style bigint, chars bigint, linked bigint")
    sides = seen.select("host", "path", "purpose", "chars", "linked", F.explode(F.array(
        F.struct(F.lit("text").alias("side"), F.col("text").alias("value")),
        F.struct(F.lit("style").alias("side"), F.col("style").alias("value")))).alias("of"))
    values = sides.groupBy("host", "path", "of.side", "of.value").agg(
        F.count(F.lit(1)).alias("n"), F.max("purpose").alias("purpose"), F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"))
    total = F.sum("n")
    entropy = F.when(total > 1, 1 - F.sum(F.col("n") * F.log("n")) / (total * F.log(total))).otherwise(1.0)
    per_side = values.groupBy("host", "path", "side").agg(
        entropy.alias("entropy"), F.max("purpose").alias("purpose"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    variety = F.max("entropy") * (1 - F.sum("linked") / F.sum("chars"))
    # What is still named a template here is no page's main part, however much it varies.
    importance = F.when(F.max("purpose") > 0, PURPOSE_WEIGHT * F.max("purpose") + (1 - PURPOSE_WEIGHT) * variety).otherwise(0.0)
    return per_side.groupBy("host", "path").agg(importance.alias("importance"))


def main_text(pages: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """The main text of every page; one row per row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``page_id``, ``url`` and ``text``: the blocks that are
    left, in page order, white space inside them and between them as one space.
    NULL and empty pages, and pages of templates only, have an empty text.
    Pages without a host count as one site.  Repeated rows pass through; other columns are ignored.
    """
    read = pages.select("page_id", "url", host_of().alias("host"), F.coalesce("html", F.lit("")).alias("text"))
    cut = style_tree(read.select("host", F.col("text").alias("html"))).where(F.col("importance") < least)
    # Saved, so that Spark knows its size: a small table is broadcast to the pages, a large one joined by host.
    cut = saved(cut.groupBy("host").agg(F.collect_list("path").alias("cut")), "site_style")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = []
            for page, paths in zip(batch.column("text").to_pylist(), batch.column("cut").to_pylist()):
                low = tuple(paths or ())
                found = blocks(page)
                kept = {path: not any(path == p or path.startswith(f"{p}/") for p in low) for path, *_ in found}
                prose = {True: 0, False: 0}
                for path, _, text, linked in found:
                    prose[kept[path]] += len(text) - linked
                if not any(kept.values()) or prose[False] > max(LONG_TEXT, prose[True]):
                    # A page repeated all over its host looks like a template; go by the markup alone.
                    kept = {path: purpose > 0 for path, purpose, *_ in found}
                texts.append(" ".join(text for path, _, text, _ in found if kept[path]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (read.join(cut, "host", "left").select("page_id", "url", "text", "cut")
            .mapInArrow(extract, f"page_id {read.schema['page_id'].dataType.simpleString()}, url string, text string"))
