"""Main text of web pages, with wrappers inferred from each host's pages."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import staged

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)|[^>]*)>", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content isn't markup.
OPAQUE = frozenset("script style textarea title xmp".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that say what follows them; table rows do where they hold the column names.
HEADINGS = frozenset("caption dt figcaption h1 h2 h3 h4 h5 h6 legend tr".split())
ASIDE = frozenset("""aside button dialog footer head iframe menu nav noscript object select svg template""".split())
#: Words in a class, id or role that mark an element as not being part of the article, unless it holds most of the text.
ASIDE_NAME = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|alert|banner|breadcrumbs?|comments?|consent
    |contentinfo|cookies?|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notices?|notifications?|pagination
    |paywall|popup|promos?|recommended|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsored|sponsor
    |subscribe|subscription|tags|toolbar|widgets?)(?:$|[\s_-])""", re.I | re.X)
PAGE_TOP = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
#: Names of discussions, which may be longer than the article.
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond)(?:-(?:area|body|form|list|section|thread|wrapper))?(?:$|\s)", re.I)
LONGEST_GROUP = 12
#: How many different texts a place in a wrapper remembers at least.
FREQUENT = 1000


@dataclass
class Block:
    """A text block of a page: its pieces between tags, whether it lies in a marked article, and the doubtful elements around it.

    An element is doubtful if it is a form or its class, id or role has a word
    for side matter. Each has a number; those of discussions are negative.
    """

    text: str
    pieces: frozenset[str]
    article: bool
    doubts: tuple[int, ...]
    heading: bool


@dataclass
class Token:
    """A tag, a text or a repeated group in a page or wrapper.

    ``key`` is what alignment compares; all texts have the same. ``texts`` says on
    how many of the token's ``pages`` each text stands there, by ``text_name``.
    Only frequent texts are kept at places with very many; ``missed`` is by how
    much their counts may be short.
    """

    key: str
    texts: dict[str, int] = field(default_factory=dict)
    optional: bool = False
    pages: int = 1
    missed: int = 0

    @property
    def slot(self) -> bool:
        """Whether pages differ here."""
        return self.missed > 0 or any(n < self.pages for n in self.texts.values())

    def add(self, other: Token) -> None:
        for text, n in other.texts.items():
            self.texts[text] = self.texts.get(text, 0) + n
        self.optional |= other.optional
        self.pages += other.pages
        self.missed += other.missed
        if len(self.texts) > 2 * FREQUENT:
            least = sorted(self.texts.values(), reverse=True)[FREQUENT]
            self.texts = {text: n - least for text, n in self.texts.items() if n > least}
            self.missed += least


def text_name(text: str) -> str:
    """A short text itself with single spaces, a digest of a longer one."""
    text = " ".join(text.split())
    return text if len(text) <= 24 else blake2b(text.encode("utf-8", "replace"), digest_size=12).hexdigest()


def read_page(html: str) -> tuple[list[Token], list[Block]]:
    """The page's token stream and its text blocks.

    Elements that by their tag never hold the article give tokens but no blocks.
    """
    tokens: list[Token] = []
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # name, aside, article, doubts
    pieces: list[str] = []
    at, end = 0, len(html)

    def close_block() -> None:
        text = " ".join("".join(pieces).split())
        parts = [text_name(p) for p in pieces]
        pieces.clear()
        if text:
            blocks.append(Block(text, frozenset(filter(None, parts)), *(stack[-1][2:] if stack else (False, ())),
                                bool(stack) and stack[-1][0] in HEADINGS))

    def add_text(raw: str) -> None:
        if raw and not (stack and stack[-1][1]):
            pieces.append(unescape(raw))
        if raw.strip():
            tokens.append(Token("#", {text_name(unescape(raw)): 1}))

    while at < end:
        found = MARKUP.search(html, at)
        if not found:
            add_text(html[at:])
            break
        add_text(html[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        name = found[2].lower()
        if name in BLOCKS:
            close_block()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if found[1]:
            tokens.append(Token(f"/{name}"))
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        named = " ".join(filter(None, (v for m in NAMED.findall(found[3]) for v in m)))
        tokens.append(Token(f"{name}.{named}" if named else name))
        if name in OPAQUE:
            close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif name not in VOID and not found[3].endswith("/"):
            if name == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            aside, article, doubts = stack[-1][1:] if stack else (False, False, ())
            aside = aside or name in ASIDE or name == "header" and not article
            if name in ("article", "main") or "main" in named.lower().split():
                article = True
            elif name == "form" or named and name not in ("html", "body") and (
                    ASIDE_NAME.search(named) or not article and PAGE_TOP.search(named)):
                doubts = (*doubts, -len(tokens) if DISCUSSION.search(named) else len(tokens))
            stack.append((name, aside, article, doubts))
    close_block()
    return tokens, blocks


def fold_repeats(tokens: list[Token]) -> list[Token]:
    """Replaces groups of tokens that follow themselves by one repeated group, shortest groups first."""
    for size in range(1, LONGEST_GROUP + 1):
        keys, out, i = [t.key for t in tokens], [], 0
        while i < len(tokens):
            group, j = keys[i:i + size], i + size
            while len(group) == size and keys[j:j + size] == group:
                j += size
            if j > i + size:
                out.append(Token(f"({' '.join(group)})+", dict.fromkeys((text for t in tokens[i:j] for text in t.texts), 1)))
                i = j
            else:
                out.append(tokens[i])
                i += 1
        tokens = out
    return tokens


def align(wrapper: list[Token], page: list[Token]) -> list[Token]:
    """The wrapper that also accepts ``page``: unequal texts become slots, tokens that one side lacks optional.

    Tokens of both are reused and changed.
    """
    a, b = [t.key for t in wrapper], [t.key for t in page]
    steps = [("equal", 0, len(a), 0, len(b))] if a == b else SequenceMatcher(None, a, b, False).get_opcodes()
    out = []
    for kind, i, j, k, m in steps:
        if kind == "equal":
            for x, y in zip(wrapper[i:j], page[k:m], strict=True):
                x.add(y)
            out += wrapper[i:j]
        else:
            for t in (*wrapper[i:j], *page[k:m]):
                t.optional = True
                out.append(t)
    return out


def template_texts(wrapper: list[Token], pages: int, least: int = 3, share: float = 0.7) -> list[str]:
    """Names of the texts that stand at one place on at least ``share`` of a host's pages, while others differ."""
    if pages < least or not any(t.slot for t in wrapper):
        return []
    return sorted({text for t in wrapper for text, n in t.texts.items() if n >= share * pages})


def without_side_matter(blocks: list[Block]) -> list[Block]:
    """The blocks outside doubtful elements; one that holds most of the text holds the article and isn't doubted.

    Discussions are left out however long they are.
    """
    held: Counter[int] = Counter()
    total = 0
    for block in blocks:
        if all(d > 0 for d in block.doubts):
            total += len(block.text)
            held.update(dict.fromkeys(block.doubts, len(block.text)))
    return [b for b in blocks if all(2 * held[d] > total for d in b.doubts)]


def without_template(blocks: list[Block], template: frozenset[str]) -> list[Block]:
    """The blocks that aren't only template text, and an article's headings that stand before one of these.

    Articles of one host often share subheadings, which are no template of the page."""
    kept: list[Block] = []
    for i in range(len(blocks) - 1, -1, -1):
        block, following = blocks[i], blocks[i + 1] if i + 1 < len(blocks) else None
        heads = block.heading and block.article and bool(kept) and kept[-1] is following
        if heads or not block.pieces <= template:
            kept.append(block)
    return kept[::-1]


def main_text(html: str, template: frozenset[str] = frozenset()) -> str:
    """The blocks of the marked article, or of the whole page if it marks none, but the host's template texts.

    A page that has nothing else there keeps them.
    """
    blocks = read_page(html)[1]
    for part in ([b for b in blocks if b.article], blocks):
        found = without_side_matter(without_template(part, template) or part)
        if found:
            return "\n\n".join(b.text for b in found)
    return ""


def _packed(wrapper: list[Token]) -> str:
    return json.dumps([[t.key, t.texts, t.optional, t.pages, t.missed] for t in wrapper], ensure_ascii=False)


def _unpacked(packed: str) -> list[Token]:
    return [Token(*values) for values in json.loads(packed)]


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, pages, wrapper`` from ``host, html``: one inferred wrapper per host, as JSON.

    Each task aligns its pages host by host, so a host sends on one wrapper per
    task however many pages it has; those are then aligned with each other.
    Pages without any tag or text don't count.
    """
    kind = "host string, pages long, wrapper string"

    def emit(found: dict[str, tuple[int, list[Token]]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(found), pa.string()), pa.array([n for n, _ in found.values()], pa.int64()),
                                pa.array([_packed(w) for _, w in found.values()], pa.string())], ["host", "pages", "wrapper"])

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, tuple[int, list[Token]]] = {}
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = fold_repeats(read_page(html)[0])
                if not page:
                    continue
                known = found.get(host)
                found[host] = (known[0] + 1, align(known[1], page)) if known else (1, page)
            yield emit(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, pages, wrapper = None, 0, []
        for batch in batches:
            for name, many, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = _unpacked(packed)
                if name == host:
                    pages, wrapper = pages + many, align(wrapper, part)
                    continue
                if host is not None:
                    yield emit({host: (pages, wrapper)})
                host, pages, wrapper = name, many, part
        if host is not None:
            yield emit({host: (pages, wrapper)})

    partial = pages.select("host", "html").mapInArrow(infer, kind)
    return partial.repartition("host").sortWithinPartitions("host").mapInArrow(merge, kind)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    White space within a block becomes one space; blocks are joined by an empty
    line. Null and empty pages, and pages without an article, give an empty
    text. Hosts with one or two pages have no template, so all their texts stay.
    Pages without a readable host are a host of their own. Repeated rows
    are answered alike; null ids stay null. Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[\w+.-]+://([^/?#]*)", 1))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host.alias("host"),
                        F.coalesce(html_column, F.lit("")).alias("html"))

    def known_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [template_texts(_unpacked(w), n) for n, w in
                     zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.list_(pa.string()))], ["host", "template"])

    templates = staged(host_wrappers(rows).mapInArrow(known_texts, "host string, template array<string>")
                       .where("size(template) > 0"), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, frozenset(template or ())) for html, template in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema[id_column].dataType.simpleString()
    found = rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
