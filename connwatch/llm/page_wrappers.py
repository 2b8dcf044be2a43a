"""Main text of web pages, by wrappers inferred from all pages of a host.

A page is a stream of slots (paths of block tags) and texts.  Its article lies in the element marked as such, without
menus, footers, adverts, forms and reader comments; pages without a mark offer all running text.  Each page is judged by
its own marks, so a host may mix layouts.

The streams of a host's pages of one layout are then aligned one after another: what they share stays, and what only
some have becomes optional.  The result, a regular expression without alternatives, is their wrapper.  It is built from
what at least half of the pages have, so its length depends on the pages' length and not on their number.  Every page is
matched against its wrapper: texts that match belong to the template and go; what fills the varying slots is the article,
with the headings right above it, which many articles may share.  Where most of an article matches, the pages are copies
of each other, and it stays whole.

Null and empty pages, and pages without an article, give empty text.  Pages without a host share wrappers.  Repeated
rows give repeated results and count as one page.
"""

from __future__ import annotations

import html as markup
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch.llm.stored import map_batches, store
from connwatch.session import ship_package

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<[!?][^>]*>?|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|[^<]+|<""",
                   re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HEADING = re.compile(r"(?:.*/|<)?h([1-6])\Z")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
             "sup time tt u var wbr acronym label nobr br img".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag closes an open element of these kinds, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "p": {"p"}}
NOT_TEXT = set("head nav header footer aside form menu button select dialog".split())
BOILERPLATE = set("nav navbar navigation menu sidebar footer header masthead ad ads advert adverts advertisement banner "
                  "promo promotion sponsor sponsored cookie cookies consent notice notices alert comment comments reply "
                  "replies respond discussion disqus related recommended share sharing social breadcrumb breadcrumbs "
                  "subscribe subscription newsletter pagination pager popup modal widget login signup search toolbar "
                  "complementary contentinfo".split())
ARTICLE = (("<article",), ("<main", "@main", "@articlebody"),
           ("@article", "@post", "@entry", "@story", "@content", "@article-body", "@post-content", "@entry-content"))
UNMARKED = len(ARTICLE)
#: Elements with these names are reader comments however much they hold.
COMMENTS = set("comment comments reply replies respond discussion disqus".split())
#: Words such as has-sidebar and no-sidebar tell of the page, not of the element.
OF_THE_PAGE = set("has no with without".split())
#: A text is part of the template from so many pages on: in a marked article, and elsewhere.
LEAST_PAGES, LEAST_UNMARKED = 5, 3
MERGE_PARTS = 64


def _signature(tag: str, attributes: str) -> str:
    """The tag with its class, id and role words, numbers made alike."""
    words = {w for _, a, b, c in ATTRIBUTE.findall(attributes) for w in (a or b or c).lower().split()} if attributes else ()
    return " ".join(["<" + tag, *sorted("@" + re.sub(r"\d+", "0", w) for w in words)])


def read_page(html: str | None) -> list[tuple[str, str, int]]:
    """The page's text blocks: (path, text, characters inside links)."""
    blocks, stack, text, linked, in_link = [], [], [], 0, False

    def flush() -> None:
        nonlocal linked
        joined = " ".join(markup.unescape("".join(text)).split())
        if joined:
            blocks.append(("/".join(s for _, s in stack), joined, linked))
        text.clear()
        linked = 0

    for found in TOKEN.finditer(html or ""):
        tag = found[3]
        if not tag:
            token = found[0]
            if found[1] or token[:2] in ("<!", "<?"):
                continue
            text.append(token)
            linked += len(token) if in_link else 0
            continue
        tag, ends = tag.lower(), bool(found[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not ends
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        in_link = False
        if tag in EMPTY:
            continue
        names = [t for t, _ in stack]
        if ends:
            if tag in names:
                while stack.pop()[0] != tag:
                    pass
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ())):
            stack.pop()
        stack.append((tag, _signature(tag, found[4])))
    flush()
    return blocks


@lru_cache(maxsize=1 << 14)
def _boilerplate(element: str) -> int:
    """2 for an element that never holds the article, 1 for one that may enclose it in spite of its name, else 0."""
    tag, *words = element.replace("@", "").lstrip("<").split(" ")
    if tag in ("html", "body"):
        return 0
    if tag != "form" and tag in NOT_TEXT or COMMENTS & set(words):
        return 2
    parts = [{w, *re.split("[-_]+", w)} for w in words]
    return int(tag == "form" or any(BOILERPLATE & p and not OF_THE_PAGE & p for p in parts))


@lru_cache(maxsize=1 << 14)
def _elements(path: str) -> tuple[tuple[str, ...], str, frozenset[str], int]:
    """(elements of a path, their tags alone, their tags and words, the greatest ``_boilerplate`` among them).

    Headings in the header of an article are its title, so that header is left out of their path.
    """
    elements = tuple("<" + e.lstrip("<") for e in path.split("/<")) if path else ()
    tags = [e.split(" ")[0] for e in elements]
    if tags and HEADING.match(tags[-1]) and "<article" in tags:
        inside = tags.index("<article")
        elements = elements[:inside] + tuple(e for e, tag in zip(elements[inside:], tags[inside:]) if tag != "<header")
    return (elements, "/".join(e.split(" ")[0][1:] for e in elements),
            frozenset(w for e in elements for w in e.split(" ")), max(map(_boilerplate, elements), default=0))


def article_blocks(blocks: list[tuple[str, str, int]]) -> tuple[int, list[tuple[str, str]]]:
    """(the page's layout: which of the ``ARTICLE`` marks it uses, or ``UNMARKED``; its article as (tags, text)).

    An element with a boilerplate name still counts as text if it encloses the main part or most of the page's text.
    """
    sizes, linked, held = Counter(), Counter(), Counter()
    for path, text, in_links in blocks:
        sizes[path] += len(text)
        linked[path] += in_links
    free = [p for p in sizes if _elements(p)[3] < 2]
    for path in free:
        elements = _elements(path)[0]
        for i in range(len(elements)):
            held[elements[:i + 1]] += sizes[path]
    most = sum(sizes[p] for p in free) / 2

    def is_text(path: str) -> bool:
        elements, _, _, worst = _elements(path)
        return not worst or all(
            not _boilerplate(e) or held[elements[:i + 1]] > most
            or any(set(ARTICLE[1]) & set(x.split(" ")) or e.startswith("<form") and x.startswith("<article")
                   for x in elements[i + 1:]) for i, e in enumerate(elements))

    open_ = [p for p in free if is_text(p)]
    layout, chosen = UNMARKED, {p for p in open_ if 2 * linked[p] < sizes[p]}
    for i, marks in enumerate(ARTICLE):
        inside = {p for p in open_ if not _elements(p)[2].isdisjoint(marks)}
        if inside:
            layout, chosen = i, inside
            break
    return layout, [(_elements(path)[1], text) for path, text, _ in blocks if path in chosen]


def _item(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def stream_of(article: list[tuple[str, str]]) -> list[int]:
    """Hashes of the article's slots and texts in order; a repeated one counts where it comes first."""
    return list(dict.fromkeys(_item(x) for tags, text in article for x in (tags, f"{tags} {text}")))


def merge(wrapper: list[list], other: list[list]) -> list[list]:
    """Align two wrappers, lists of [item, is optional]; what only one has becomes optional."""
    a, b = [x for x, _ in wrapper], [x for x, _ in other]
    if a == b:
        return [[x, p or q] for (x, p), (_, q) in zip(wrapper, other)]
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[x, p or q] for (x, p), (_, q) in zip(wrapper[i:j], other[k:m])]
        else:
            out += [[x, True] for x, _ in wrapper[i:j] + other[k:m]]
    return out


def _covers(wrapper: Sequence[int], stream: Sequence[int]) -> bool:
    rest = iter(wrapper)
    return all(x in rest for x in stream)


def merge_all(streams: set[tuple[int, ...]]) -> list[list]:
    """The wrapper of several streams."""
    out: list[list] = []
    for stream in sorted(streams, key=lambda s: (-len(s), s)):
        if not out:
            out = [[x, False] for x in stream]
        elif _covers([x for x, _ in out], stream):
            own = set(stream)
            out = [[x, optional or x not in own] for x, optional in out]
        else:
            out = merge(out, [[x, False] for x in stream])
    return out


def template_items(stream: list[int], wrapper: Sequence[int]) -> set[int]:
    """Items of a page's stream that match its wrapper."""
    known = set(wrapper)
    own = [x for x in stream if x in known]
    if _covers(wrapper, own):
        return set(own)
    matches = SequenceMatcher(None, own, wrapper, autojunk=False).get_matching_blocks()
    return {x for i, _, n in matches for x in own[i:i + n]}


def varying_texts(article: list[tuple[str, str]], wrapper: Sequence[int]) -> list[str]:
    """The article's texts without those of the template; fixed headings stay where varying text comes right below."""
    texts = [text for _, text in article]
    if not wrapper:
        return texts
    fixed = template_items(stream_of(article), wrapper)
    kept, above = [], 0  # above: headings of a lower level than this belong to the text that follows
    for tags, text in reversed(article):
        heading = HEADING.match(tags)
        level = int(heading[1]) if heading else 7
        if _item(f"{tags} {text}") not in fixed or level < above:
            kept.append(text)
            above = level
        elif not heading:
            above = 0
    return kept[::-1] if 2 * sum(map(len, kept)) >= sum(map(len, texts)) else texts


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``layout`` and ``wrapper``, the items of the wrapper in order.

    Items are counted by (host, layout, item), and only those that half of the pages share are aligned.  Tasks merge
    their own pages first, and partial wrappers are merged in two steps, so no host needs a task of its own size.
    """
    key = ["host", "layout"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article_blocks(read_page(html.as_py())) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([layout for layout, _ in found], pa.int32()),
                 pa.array([stream_of(article) for _, article in found], pa.list_(pa.int64()))], [*key, "stream"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[tuple, set[tuple]] = {}
        for batch in batches:
            for host, layout, stream in zip(*(batch.column(c).to_pylist() for c in (*key, "stream"))):
                own = shapes.setdefault((host, layout), set())
                own.add(tuple(stream))
                if len(own) > 200:
                    shapes[host, layout] = {tuple(x for x, _ in merge_all(own))}
        wrappers = [json.dumps(merge_all(own)) for own in shapes.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in shapes], pa.string()), pa.array([n for _, n in shapes], pa.int32()),
             pa.array([zlib.crc32(w.encode()) % MERGE_PARTS for w in wrappers], pa.int32()),
             pa.array(wrappers, pa.string())], [*key, "part", "wrapper"])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for text in sorted(set(rows["wrapper"])):
            one = json.loads(text)
            wrapper = one if wrapper is None else merge(wrapper, one)
        return rows[:1].assign(part=0, wrapper=json.dumps(wrapper))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        whole = combine(rows)
        return whole[key].assign(wrapper=[[x for x, _ in json.loads(w)] for w in whole["wrapper"]])

    read_pages = map_batches(pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string")), read,
                             "host string, layout int, stream array<bigint>")
    streams = store(read_pages.where(F.size("stream") > 0).distinct(), "article-streams")
    least = F.when(F.col("layout") == UNMARKED, LEAST_UNMARKED).otherwise(LEAST_PAGES)
    totals = streams.groupBy(*key).agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least)
    counts = (streams.select(*key, F.explode("stream").alias("item")).groupBy(*key, "item")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    shared = store(counts.join(totals, key).where(2 * F.col("n") >= F.col("pages"))
                   .groupBy(*key).agg(F.collect_list("item").alias("shared")), "shared-items")
    known = streams.join(shared, key).select(*key, F.array_intersect("stream", "shared").alias("stream")).distinct()
    schema = "host string, layout int, part int, wrapper string"
    steps = map_batches(known, partial, schema).groupBy(*key, "part").applyInPandas(combine, schema)
    return steps.groupBy(*key).applyInPandas(finish, "host string, layout int, wrapper array<bigint>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (one line per block of the article) and ``n_chars`` of every page."""
    ship_package(pages.sparkSession)
    wrappers = store(infer_wrappers(pages).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("layout", "wrapper"))).alias("wrappers")), "page-wrappers")
    own = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"),
                       host_of(F.col("url")).alias("host"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, known in zip(batch.column("html"), batch.column("wrappers")):
                layout, article = article_blocks(read_page(html.as_py()))
                texts.append("\n".join(varying_texts(article, dict(known.as_py() or ()).get(layout, ()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = own.join(wrappers, "host", "left")
    return map_batches(joined, rows, "page_id bigint, url string, text string, n_chars bigint")
