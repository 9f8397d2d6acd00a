"""Split a large XML document into sections that can be parsed as standalone documents.

The input is a sequence of chunks that each end in `>`. Each chunk is summarized independently in an outline of the
elements it closes and leaves open. Scanning the outlines in order then gives the open elements at any boundary.
Each section is prefixed with the prolog and those elements' start tags, and closes any elements it leaves open. The
document is well-formed if and only if every section is, so validation is left to the XML parser.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

# Opening and closing delimiters of a chunk's non-tag entry states: content, comment, CDATA and processing instruction.
ENTRY_DELIMITERS = {b"": b"", b"<!--": b"-->", b"<![CDATA[": b"]]>", b"<?": b"?>"}
_ATTRIBUTES = rb"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""


class ChunkOutline(NamedTuple):
    """A chunk's effect on the open element stack. Content, if any, begins at `start`; `unfinished` markup follows."""

    start: int | None
    closed: list[bytes]
    closed_at: list[int]
    opened: list[bytes]
    unfinished: bytes


class Chunk(NamedTuple):
    """`lead` is the text before the first `<`; `outlines` has one item per ENTRY_DELIMITERS state, None if invalid."""

    place: tuple[int, ...]
    size: int
    prolog: bytes | None
    lead: bytes
    outlines: list[ChunkOutline | None]


class Fragment(NamedTuple):
    """Part of a section: bytes `begin` to `end` of the chunk at `place`, with prefix `before` and suffix `after`."""

    place: tuple[int, ...]
    begin: int
    end: int
    before: bytes = b""
    after: bytes = b""


def describe_chunk(position: tuple[int, ...], text: bytes, record_tag: bytes) -> Chunk:
    """Summarize a chunk for `split_into_sections`. The `position` of a document's first chunk is all zeros."""
    root = (
        None
        if any(position)
        else next(
            (m for m in _markup_pattern(record_tag).finditer(text) if m.lastgroup), None
        )
    )
    # A null byte indicates UTF-16, which encodes tags differently.
    prolog = (
        text[: root.start()] if root and root["opening"] and 0 not in text[:4] else None
    )
    outlines = [
        _build_outline(text, entry_state, record_tag)
        for entry_state in ENTRY_DELIMITERS
    ]
    return Chunk(position, len(text), prolog, text.partition(b"<")[0], outlines)


def split_into_sections(
    chunks: Iterable[Chunk], record_tag: bytes
) -> Iterator[list[Fragment]]:
    """Split a document into sections, once per chunk where possible and never inside a `record_tag` element.

    The document is not split if its first chunk does not open the root element. If its tags are unbalanced, the last
    section is empty, so any XML parser will reject it.
    """
    section = []
    stack = []
    partial_markup = b""
    prolog = None
    for chunk in chunks:
        prolog = prolog if section else chunk.prolog
        split_point = None
        if prolog is not None:
            if not (
                scan_result := _find_split_point(
                    chunk, stack, partial_markup, record_tag
                )
            ):
                break
            split_point, stack, partial_markup = scan_result
        offset, prefix = 0, b""
        if split_point:
            offset, open_tags = split_point
            *preceding, last = (
                [*section, Fragment(chunk.place, 0, offset)] if offset else section
            )
            yield [
                *preceding,
                last._replace(
                    after=b"".join(
                        b"</%b>" % _tag_name(tag) for tag in reversed(open_tags)
                    )
                ),
            ]
            section, prefix = [], prolog + b"".join(open_tags)
        section.append(Fragment(chunk.place, offset, chunk.size, prefix))
    else:
        if not stack and not partial_markup:
            yield section
            return
    yield [Fragment(chunk.place, 0, 0)]


def _find_split_point(
    chunk: Chunk, stack: list[bytes], partial_markup: bytes, record_tag: bytes
) -> tuple | None:
    """Return a chunk's first split point as (offset, open tags), with the updated `stack` and `partial_markup`."""
    in_tag = partial_markup not in ENTRY_DELIMITERS
    partial_tag_outline = _build_outline(
        partial_markup + chunk.lead if in_tag else b"", b"", record_tag
    )
    chunk_outline = chunk.outlines[
        0 if in_tag else list(ENTRY_DELIMITERS).index(partial_markup)
    ]
    if partial_tag_outline is None or chunk_outline is None:
        return None
    candidates = (
        [] if in_tag or chunk_outline.start is None else [(chunk_outline.start, stack)]
    )
    for outline in partial_tag_outline, chunk_outline:
        for name, end in zip(outline.closed, outline.closed_at):
            if not stack or _tag_name(stack[-1]) != name:
                return None
            stack = stack[:-1]
            candidates += [(end, stack)] * (outline is chunk_outline)
        stack = stack + outline.opened

    def is_between_records(open_tags: list[bytes]) -> bool:
        return bool(open_tags) and all(
            _tag_name(tag).rpartition(b":")[2] != record_tag for tag in open_tags
        )

    split_point = next(
        (candidate for candidate in candidates if is_between_records(candidate[1])),
        None,
    )
    return (
        split_point,
        stack,
        partial_tag_outline.unfinished or chunk_outline.unfinished,
    )


def _build_outline(
    text: bytes, entry_state: bytes, record_tag: bytes
) -> ChunkOutline | None:
    if (start := text.find(ENTRY_DELIMITERS[entry_state])) < 0:
        return ChunkOutline(None, [], [], [], entry_state)
    outline = ChunkOutline(start + len(ENTRY_DELIMITERS[entry_state]), [], [], [], b"")
    for match in _markup_pattern(record_tag).finditer(text, outline.start):
        if match["unfinished"]:
            return outline._replace(unfinished=match[0])
        if match["opening"] and not match[0].endswith(b"/>"):
            outline.opened.append(match[0])
        elif match["closing"] and not outline.opened:
            outline.closed.append(match["closing"])
            outline.closed_at.append(match.end())
        elif (
            match["stray"]
            or match["closing"]
            and match["closing"] != _tag_name(outline.opened.pop())
        ):
            return None
    return outline


def _tag_name(tag: bytes) -> bytes:
    return re.match(rb"<([^\s>]*)", tag)[1]


@cache
def _markup_pattern(record_tag: bytes) -> re.Pattern:
    """Compile the markup regex. As a fast path, its first alternative consumes a whole simple record in one match."""
    alternatives = [
        rb"<(?P<record>(?:\w+:)?%b)(?:\s%b)?(?<!/)>"
        % (re.escape(record_tag), _ATTRIBUTES)
        + rb"(?:[^<]++|<(?![!?]|/?(?P=record)\b))*+</(?P=record)>",
        rb"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<![A-Z]%b(?=[<>])" % _ATTRIBUTES,
        rb"</(?P<closing>[^\s<>]++)\s*>|(?P<opening><[^!?/]%b>)" % _ATTRIBUTES,
        rb"(?P<unfinished><!--|<!\[CDATA\[|<\?|<[^<]*+\Z)|(?P<stray><)",
    ]
    return re.compile(b"|".join(alternatives), re.DOTALL)
