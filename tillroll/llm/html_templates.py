"""Main text of web pages, by deducing each site's template from its pages.

Pages of a host come from a few templates. A token is a block element by its place:
the elements it stands in, each with its classes. Tokens that stand on the same pages
(their occurrence vectors are equal) form a class, and a class that enough of the
host's pages hold is valid. Texts that change with every page of their class are
content, and texts that change less often belong to the template. On each page the
valid tokens nest as their elements do; the article is the innermost element that
still holds nearly all of the content expected there, and everything in it is read
out, headings that all pages share included.

Names of elements and classes only help: they set aside menus, comments and the like,
but never the part of a page that holds its article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillroll.session import new_work_dir

#: Share of a host's pages that a class of tokens must stand on to be valid.
LEAST_SHARE = 0.05
#: Share of a page's expected content that its article holds at least, and an element named as the article.
ARTICLE_SHARE, NAMED_SHARE = 0.85, 0.3
#: Outside an article element, a list with this share of linked text is a menu.
MENU_SHARE = 0.8

#: A comment, a declaration, an element whose content isn't text, or a tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|title|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)|<\Z|<(/?)([a-zA-Z][-a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold others.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next block begins, so an end tag that is missing does no harm.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre".split())
#: Elements that aren't the article wherever they stand.
ASIDE = frozenset("nav footer aside button menu dialog head".split())
#: Words in an element's class, id or role that say the same, unless the element holds the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies cta discussion disqus footer hidden menu modal nav navbar"
    " navigation newsletter notice popup promo related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


class Node(NamedTuple):
    """A block element of a page: its parent's number, its token, its tag, and whether a name sets it aside."""

    parent: int
    token: int
    tag: str
    named_aside: bool


class Block(NamedTuple):
    """A block of text: the number of its element, the text, and how much of it is linked."""

    node: int
    text: str
    linked: int


@lru_cache(1 << 16)
def _token(parent: int, label: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{parent} {label}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 12)
def _named_aside(names: str) -> bool:
    return not ASIDE_WORDS.isdisjoint(re.split(r"[-_\s]+", names))


def read_page(page: str) -> tuple[list[Node], list[Block]]:
    """The block elements of a page, parents first, and its blocks of text in page order.

    Character references are decoded and white space is folded. Numbers in class
    names don't tell tokens apart, nor do the classes of an article, which often
    name its subject.
    """
    nodes, blocks = [Node(-1, 0, "", False)], []
    path, n_open = [0], Counter()
    held, at, leaf, linked, in_link = [], 0, 0, 0, False

    def add(piece: str) -> int:
        held.append(piece)
        return len(piece.strip()) if in_link else 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append(Block(leaf or path[-1], text, min(linked, len(text))))

    for tag in _MARKUP.finditer(page):
        linked += add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                held.append(" ")
            continue
        close_block()
        leaf, linked = 0, 0
        if name in ("html", "body"):
            if not tag[2]:
                path, n_open = [0], Counter()
        elif tag[2]:
            if n_open[name]:
                while True:
                    last = nodes[path.pop()].tag
                    n_open[last] -= 1
                    if last == name:
                        break
        elif name not in VOID and not tag[4].endswith("/"):
            names = {kind.lower(): "".join(value).lower() for kind, *value in _NAMES.findall(tag[4])}
            label = name if name in ("article", "main") else f"{name} {re.sub('[0-9]+', '0', names.get('class', ''))}"
            nodes.append(Node(path[-1], _token(nodes[path[-1]].token, label), name, name == "form" or _named_aside(" ".join(names.values()))))
            if name in LEAVES:
                leaf = len(nodes) - 1
            else:
                path.append(len(nodes) - 1)
                n_open[name] += 1
    linked += add(page[at:])
    close_block()
    return nodes, blocks


_TOKEN = StructType([StructField(name, LongType()) for name in ("token", "times", "chars", "wording")])


@F.arrow_udf(ArrayType(_TOKEN))
def page_tokens(pages: pa.Array) -> pa.Array:
    """The different tokens of each page that hold text: how often, with how many characters outside links, and a hash of their texts."""
    found = []
    for page in pages:
        nodes, blocks = read_page(page.as_py() or "")
        tokens: dict[int, list] = {}
        for node, text, linked in blocks:
            entry = tokens.setdefault(nodes[node].token, [set(), 0, hashlib.blake2b(digest_size=8)])
            entry[0].add(node)
            entry[1] += len(text) - linked
            entry[2].update(text.encode("utf-8", "surrogatepass") + b"\n")
        found.append([{"token": token, "times": len(own), "chars": chars, "wording": int.from_bytes(wording.digest(), "little", signed=True)}
                      for token, (own, chars, wording) in tokens.items()])
    return pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in _TOKEN.names])))


def host(url: Column) -> Column:
    """The host of an address, in lower case; "" if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][-+.a-zA-Z0-9]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of every host: ``host`` and ``template``, the content expected in each valid token.

    ``pages`` has ``host`` and ``html``; copies of a page count once. An occurrence
    vector is kept as the sum of the hashes of a token's pages: equal vectors have
    equal sums, and tasks add up their own pages before anything is shuffled. A
    template is no longer than the tokens of 1 / ``LEAST_SHARE`` average pages.
    """
    mark = F.pmod(F.xxhash64("html"), F.lit((1 << 61) - 1)).alias("mark")
    tokens = pages.select("host", mark, F.explode(page_tokens("html")).alias("t")).select("host", "t.token", "t.wording", "mark", "t.times", "t.chars").distinct()
    wordings = tokens.groupBy("host", "token", "wording").agg(
        F.sum(F.col("mark").cast("decimal(19,0)")).alias("vector"), F.count("*").alias("n_pages"), F.sum("times").alias("times"), F.sum("chars").alias("chars"))
    places = wordings.groupBy("host", "token").agg(
        F.sum("vector").alias("vector"), F.sum("n_pages").alias("n_pages"), F.count("*").alias("n_wordings"), (F.sum("chars") / F.sum("times")).alias("chars"))
    classes = places.groupBy("host", "vector", "n_pages").agg(F.collect_list(F.struct("token", "n_wordings", "chars")).alias("members"))
    largest = places.groupBy("host").agg(F.max("n_pages").alias("most_pages"))
    content = F.transform("members", lambda m: F.struct(m["token"].alias("token"), (m["chars"] * m["n_wordings"] / F.col("n_pages")).cast("float").alias("content")))
    valid = classes.join(largest, "host").where(F.col("n_pages") >= LEAST_SHARE * F.col("most_pages"))
    return valid.select("host", content.alias("members")).groupBy("host").agg(F.flatten(F.collect_list("members")).alias("template"))


def _sums(nodes: list[Node], own: list[float]) -> list[float]:
    """What each element holds, the elements within it included."""
    sums = list(own)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _set_aside(nodes: list[Node], content: list[float]) -> list[bool]:
    """Which elements are, or stand in, something other than the article by their names."""
    aside = [False] * len(nodes)
    for i in range(1, len(nodes)):
        aside[i] = aside[nodes[i].parent] or nodes[i].tag in ASIDE
    sums = _sums(nodes, [0.0 if out else c for out, c in zip(aside, content)])
    # A name like "has-sidebar" on what holds the article speaks of the page's layout.
    core = next((i for tags in (("article", "main"), ("h1",)) for i, node in enumerate(nodes) if node.tag in tags and not aside[i]), 0)
    holds_article, i = set(), core
    while i > 0:
        if nodes[core].tag != "h1" or sums[i] >= sums[0] / 2:
            holds_article.add(i)
        i = nodes[i].parent
    for i in range(1, len(nodes)):
        most = not core and sums[i] >= ARTICLE_SHARE * sums[0]
        aside[i] = aside[i] or aside[nodes[i].parent] or (nodes[i].named_aside and i not in holds_article and not most)
    return aside


def article_text(page: str, template: dict[int, float]) -> str:
    """The texts of a page's article, one block a line, given the content expected in each token."""
    nodes, blocks = read_page(page)
    own = [0.0] * len(nodes)
    for node, text, linked in blocks:
        own[node] += len(text) - linked
    content = [template.get(node.token, chars) if chars else 0.0 for node, chars in zip(nodes, own)]
    aside = _set_aside(nodes, content)
    sums = _sums(nodes, [0.0 if out else c for out, c in zip(aside, content)])
    articles = Counter(node.parent for i, node in enumerate(nodes) if node.tag == "article" and not aside[i])
    root = 0
    for i, node in enumerate(nodes):
        named = node.tag == "main" or (node.tag == "article" and articles[node.parent] == 1)
        if node.parent == root and node.tag not in LEAVES and not aside[i] and 0 < sums[0] * (NAMED_SHARE if named else ARTICLE_SHARE) <= sums[i]:
            root = i

    chars, linked, n_blocks = [0.0] * len(nodes), [0.0] * len(nodes), [0.0] * len(nodes)
    for block in blocks:
        chars[block.node] += len(block.text)
        linked[block.node] += block.linked
        n_blocks[block.node] += 1
    chars, linked, n_blocks = _sums(nodes, chars), _sums(nodes, linked), _sums(nodes, n_blocks)
    inside, in_article = [root == 0] + [False] * (len(nodes) - 1), [False] * len(nodes)
    for i in range(1, len(nodes)):
        parent, tag = nodes[i].parent, nodes[i].tag
        in_article[i] = in_article[parent] or tag in ("article", "main")
        is_menu = not in_article[i] and i != root and n_blocks[i] >= 3 and linked[i] >= MENU_SHARE * chars[i]
        # A header within the article holds its title; one of the whole page doesn't.
        is_page_header = tag == "header" and root == 0 and not in_article[i]
        inside[i] = i == root or (inside[parent] and not aside[i] and not is_menu and not is_page_header)
    kept = [block for block in blocks if inside[block.node]]
    if kept and not any(nodes[block.node].tag == "h1" for block in kept):
        # The title may stand before the article's element; the site's own name varies too little.
        titles = [b for b in blocks if b.node < root and nodes[b.node].tag == "h1" and not aside[b.node] and content[b.node] >= len(b.text) / 4]
        kept = titles[-1:] + kept
    return "\n".join(block.text for block in kept)


@F.arrow_udf(StringType())
def slot_text(pages: pa.Array, hosts: pa.Array, templates: pa.Array) -> pa.Array:
    """The article of each page, read with its host's template."""
    known: dict[str, dict[int, float]] = {}
    found = []
    for page, name, template in zip(pages, hosts, templates):
        name = name.as_py()
        if name not in known:
            known[name] = {entry["token"]: entry["content"] for entry in template.as_py() or ()}
        found.append(article_text(page.as_py() or "", known[name]))
    return pa.array(found, pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    Blocks follow page order, one a line, with character references decoded and
    white space folded. A null, empty or textless page gives an empty text; markup
    that is cut off or badly nested is read as far as it goes; pages without a host
    share one template; repeated rows give equal rows. The templates are saved in
    the shared folder first, so Spark knows their size when it joins them.
    """
    own = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    path = new_work_dir(pages.sparkSession, "templates")
    deduce_templates(own).write.parquet(path)
    read = own.join(pages.sparkSession.read.parquet(path), "host", "left").select("page_id", "url", slot_text("html", "host", "template").alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))
