"""Main text of web pages, with site templates removed.

Menus, footers and boxes of a site are the same markup on page after page. Every
element subtree is hashed, the hashes are counted per host over pages that
differ, and subtrees that recur on a good share of them are deleted before the
text is read. An article that appears under several headlines recurs too, so
what holds most of an article is kept. Elements
that are never article text (scripts, forms, navigation, adverts, comments) are
deleted by tag, role or class name, also on a host's only page, unless they hold
the article itself.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"                                                     # comment
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)(?:>|\Z)"  # tag
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
_CLASSES = re.compile(r"""(?:^|\s)(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot "
             "thead tr ul".split())
ROOTS = {"article", "main"}
# Elements whose recurrence marks a template; text blocks such as p or h1 are not among them.
CONTAINERS = set("aside center details div dl figure footer form header nav ol section table ul".split())
NEVER_TEXT = set("aside audio button canvas dialog footer form head menu nav object video".split())
ASIDES = NEVER_TEXT - {"form"}
# Whole class names, ids and roles; "_" counts as "-".
NEVER_TEXT_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted reactions related replies respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper adsbygoogle comment-form comment-list comments-area comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice main-menu main-nav main-navigation nav-bar nav-menu "
    "newsletter-signup related-articles related-content related-posts search-bar search-box search-form share-bar "
    "share-buttons share-links side-bar site-footer site-nav site-navigation social-buttons social-icons "
    "social-links social-media social-share".split())
# Parts of longer names, such as post-comments, comment-body, site-notice or cookie-message.
COMMENT_PARTS = {"comment", "comments"}
NOTICE_PARTS = {"notice", "notices"}
COOKIE_PARTS = {"cookie", "cookies"}
MESSAGE_PARTS = set("alert banner bar box consent dialog info law message modal notice overlay policy popup prompt wall "
                    "warning".split())
# What a page has or lacks says nothing of the element that is named so.
STATE_PARTS = {"has", "no", "with", "without"}
HEADER_NAMES = {"header", "page-header", "site-header"}
# Parts of an article whose id is an anchor, made from their own heading.
ANCHORED = set("h1 h2 h3 h4 h5 h6 section".split())
# What a start tag closes when it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _is_remark(name: str) -> bool:
    """Whether a compound name is one of reader comments or of a notice."""
    parts = name.split("-")
    if len(parts) < 2 or parts[0] in STATE_PARTS:
        return False
    return bool(COMMENT_PARTS & {parts[0], parts[-1]} or parts[-1] in NOTICE_PARTS
                or COOKIE_PARTS & set(parts) and MESSAGE_PARTS & set(parts))


def _never_text(tag: str, attributes: str, in_root: bool) -> bool:
    if tag in NEVER_TEXT or tag == "header" and not in_root:
        return True
    if not attributes or tag in ROOTS or tag in ("html", "body"):
        return False
    found = (_CLASSES if in_root and tag in ANCHORED else _NAMES).finditer(attributes)
    names = {w for m in found for w in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
    return bool(names & NEVER_TEXT_NAMES or not in_root and names & HEADER_NAMES or _HIDDEN.search(attributes)
                or tag not in ANCHORED and any(map(_is_remark, names)))


def elements(page: str) -> tuple[list[list], list[tuple[int, int, int, str]]]:
    """(nodes, texts) of a page. A node is [tag, parent, start, end, dropped];
    a text is (node, start, end, tag that came before it)."""
    nodes, texts = [["", -1, 0, len(page), False]], []
    here, at, root, before = 0, 0, 0, ""

    def close(node: int, end: int) -> int:
        nonlocal here, root
        while here != node:
            nodes[here][3] = end
            root -= nodes[here][0] in ROOTS
            here = nodes[here][1]
        return here

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            texts.append((here, at, m.start(), before))
            before = ""
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in VOID:
            before = tag if tag in ("br", "hr") else before
            continue
        if m[2]:
            node = here
            while node and nodes[node][0] != tag:
                node = nodes[node][1]
            if node:
                close(nodes[node][1], at)
            before = tag if tag in BLOCKS or tag in ("td", "th") else before
            continue
        if tag in CLOSES or tag in BLOCKS:
            node, closes = here, CLOSES.get(tag, {"p"})
            while node and nodes[node][0] not in closes and (nodes[node][0] not in BLOCKS or tag in ("td", "th", "tr") and nodes[node][0] == "p"):
                node = nodes[node][1]
            if node and nodes[node][0] in closes:
                close(nodes[node][1], m.start())
        if tag in ROOTS and not root:         # what holds the article stays, unless its tag says that it is an aside
            node = here
            while node:
                nodes[node][4] = nodes[node][4] and nodes[node][0] in ASIDES
                node = nodes[node][1]
        nodes.append([tag, here, m.start(), len(page), _never_text(tag, m[4], root > 0)])
        here = len(nodes) - 1
        root += tag in ROOTS
        before = tag if tag in BLOCKS or tag in ("td", "th") else before
    if at < len(page):
        texts.append((here, at, len(page), before))
    for node in nodes[1:]:
        node[4] = node[4] or nodes[node[1]][4]
    return nodes, texts


def subtree_hashes(page: str) -> dict[int, int]:
    """Node -> hash of its markup, for containers that are not dropped anyway."""
    import xxhash

    nodes, _ = elements(page)
    return {i: xxhash.xxh64_intdigest(page[n[2]:n[3]].encode("utf-8", "surrogatepass")) - (1 << 63)
            for i, n in enumerate(nodes) if n[0] in CONTAINERS and not n[4]}


def _drop(page: str, nodes: list[list], texts: list[tuple[int, int, int, str]], rooted: list[bool],
          found: dict[int, int]) -> None:
    """Delete the recurring subtrees ``found`` (node -> pages that hold it).

    Inside an article the most common go first, and those equally common go
    together or, when they hold most of the article text that is left, stay.
    """
    groups = defaultdict(set)
    for i, count in found.items():
        groups[rooted[i], count].add(i)
    for inside, count in sorted(groups, reverse=True):
        gone = [False] * len(nodes)
        for i, node in enumerate(nodes[1:], 1):
            gone[i] = gone[node[1]] or i in groups[inside, count]
        if inside:
            left = [(gone[i], len("".join(page[start:end].split()))) for i, start, end, _ in texts if rooted[i] and not nodes[i][4]]
            if 2 * sum(n for g, n in left if g) > sum(n for _, n in left):
                continue
        for node, g in zip(nodes, gone, strict=True):
            node[4] = node[4] or g


def main_text(page: str | None, templates: Mapping[int, int] | None = None) -> str:
    """The article text: white space inside a block is one space, blocks are
    joined by an empty line. ``templates`` holds hashes of subtrees to delete,
    each with the number of pages that hold it."""
    if not page:
        return ""
    nodes, texts = elements(page)
    rooted = [False] * len(nodes)
    for i, (tag, parent, *_) in enumerate(nodes[1:], 1):
        rooted[i] = rooted[parent] or tag in ROOTS
    if templates:
        _drop(page, nodes, texts, rooted, {i: templates[h] for i, h in subtree_hashes(page).items() if h in templates})
    whole = not any(r and not n[4] for r, n in zip(rooted, nodes, strict=True))
    blocks, last = [], -2
    for node, start, end, before in texts:
        if nodes[node][4] or not (whole or rooted[node]):
            last = -2 if before in BLOCKS else last
            continue
        owner = node
        while owner and nodes[owner][0] not in BLOCKS:
            owner = nodes[owner][1]
        if owner != last or before in BLOCKS:
            blocks.append([])
            last = owner
        blocks[-1].append((" " if before else "") + page[start:end])
    clean = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(b for b in clean if b)


def extract_text(pages: DataFrame, min_pages: int = 5, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html", min_share: float = 0.1) -> DataFrame:
    """Per row: the id, url and text of the page (empty if there is none).

    A subtree is template when at least ``min_pages`` pages of its host with
    different article text hold it, and more than ``min_share`` of all those of
    the host. Pages without a url form a host of their
    own. Repeated rows give the same text each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    # Pages are known by host and content: ids can be missing or repeated.
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = rows.withColumn("host", host).withColumn("page", F.xxhash64("html"))
    kind = rows.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            found = [(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([xxhash.xxh64_intdigest(main_text(p).encode("utf-8", "surrogatepass")) - (1 << 63) for p in found]),
                 pa.array([list(set(subtree_hashes(p).values())) for p in found], pa.list_(pa.int64()))],
                names=["page", "host", "article", "trees"])

    seen = stored(rows.select("page", "host", "html").mapInArrow(
        hashed, "page bigint, host string, article bigint, trees array<bigint>"), "page-subtrees")
    trees = seen.select("page", "host", "article", F.explode("trees").alias("tree"))
    hosts = seen.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = (trees.select("host", "tree", "article").distinct().groupBy("host", "tree").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= min_pages).join(hosts, "host").where(F.col("n") > min_share * F.col("pages"))
                 .select("host", "tree", "n"))
    templates = trees.join(recurring, ["host", "tree"]).groupBy("host", "page").agg(F.collect_set(F.struct("tree", "n")).alias("templates"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(p.as_py(), {x["tree"]: x["n"] for x in t.as_py() or ()})
                    for p, t in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string())],
                                             names=[id_col, url_col, "text"])

    return rows.join(templates, ["host", "page"], "left").select("id", "url", "html", "templates").mapInArrow(read, f"`{id_col}` {kind}, `{url_col}` string, text string")
