"""Metadata and plain-text records derived from archived web responses.

Each WARC response becomes a ``metadata`` record with its HTTP headers, digests
and title, and a ``conversion`` record with its readable text. Both refer to the
response's record id and keep its target and date.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = "source_id long, headers map<string,string>, block binary"

_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|svg)\b[^>]*>)", re.I)
_TITLE = re.compile(r"<()(title)\b[^>]*>", re.I)
_BREAK = re.compile(r"<(?:/?(?:address|article|aside|blockquote|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header"
                    r"|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul|title|head|body)|br)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-z/!?][^>]*>", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_META = re.compile(rb"<meta\b[^>]*", re.I)
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n")
HEAD_BYTES = 4096           # of a page, in which its own charset stands
PIECE_BYTES = 1 << 14       # decompressed at once


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def elements(page: str, opening: re.Pattern) -> Iterator[tuple[int, int, int, int]]:
    """Start, inner start, inner end and end of each closed element, or comment, that ``opening`` finds.

    The page is read forwards once. After a kind of element was found not to be closed any more, others of
    its kind are passed over without another search.
    """
    at, unclosed = 0, set()
    while found := opening.search(page, at):
        kind, at = (found[1] or found[2]).lower(), found.end()
        if kind not in unclosed:
            closing = re.compile("-->" if kind == "!--" else rf"</{kind}\s*>", re.I).search(page, at)
            if closing:
                yield found.start(), found.end(), closing.start(), closing.end()
                at = closing.end()
            else:
                unclosed.add(kind)


def readable_text(page: str) -> str:
    """What a reader sees of an HTML page, one line per block, without blank lines."""
    last = page.rfind(">") + 1      # no tag ends behind it, so none needs to be looked for there
    page, rest = page[:last], page[last:]
    parts, at = [], 0
    for start, _, _, end in elements(page, _HIDDEN):
        parts += [page[at:start], " "]
        at = end
    shown = _TAG.sub("", _BREAK.sub("\n", "".join([*parts, page[at:]]))) + rest
    lines = (" ".join(line.split()) for line in html.unescape(shown).split("\n"))
    return "\n".join(line for line in lines if line)


def split_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields and raw payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(name.strip(), value.strip()) for name, _, value in (x.partition(":") for x in lines) if name.strip()]
    return status, fields, payload


def _inflated(data: bytes, window: int) -> bytes:
    """All members of compressed data; of a damaged one what comes before the damage."""
    parts, at, reader = [], 0, zlib.decompressobj(window)
    while at < len(data):
        piece, before = data[at:at + PIECE_BYTES], reader.copy()
        try:
            parts.append(reader.decompress(piece))
        except zlib.error:
            with suppress(zlib.error):
                for i in range(len(piece)):
                    parts.append(before.decompress(piece[i:i + 1]))
            break
        at += len(piece) - len(reader.unused_data)
        if reader.eof:
            if window < 0:
                break
            reader = zlib.decompressobj(window)
    return b"".join(parts)


def _decoded(payload: bytes, fields: dict[str, str]) -> bytes | None:
    """The payload without transfer and content codings; as far as it can be read if it is damaged.

    None if it has a content coding other than gzip and deflate.
    """
    if "chunked" in fields.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while (match := _CHUNK.match(payload, at)) and (size := int(match[1], 16)):
            at = match.end() + size
            parts.append(payload[match.end():at])
        payload = b"".join(parts)
    for coding in reversed(fields.get("content-encoding", "").lower().split(",")):
        coding = coding.strip()
        if coding in ("gzip", "x-gzip", "deflate"):
            # Some servers send deflate without its header.
            payload = _inflated(payload, 47) or (_inflated(payload, -15) if coding == "deflate" else b"")
        elif coding not in ("", "identity"):
            return None
    return payload


def _page(data: bytes, kind: str) -> str:
    """The text of a page in the charset of its HTTP header, or else the one that it names itself, or else UTF-8."""
    named = _CHARSET.search(kind)
    if not named and "html" in kind:
        named = next(filter(None, (_CHARSET.search(tag[0].decode("latin-1")) for tag in _META.finditer(data[:HEAD_BYTES]))), None)
    try:
        return data.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return data.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple[dict[str, str], bytes]:
    """A derived record; its id follows from the source's, so a repeated run gives the same."""
    origin = source.get("WARC-Record-ID", "")
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {origin}')}>",
        "WARC-Refers-To": origin, "WARC-Target-URI": source.get("WARC-Target-URI", ""),
        "WARC-Date": source.get("WARC-Date", ""), "WARC-Block-Digest": digest(block),
        "Content-Type": content_type, "Content-Length": str(len(block))}
    return {name: value for name, value in headers.items() if value}, block


def derive(source: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata record of one response and, if it is text, its conversion record."""
    status, fields, payload = split_http(block)
    named = {name.lower(): value for name, value in fields}
    kind = named.get("content-type", "text/html").lower()
    about = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in fields),
             ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(payload)),
             ("source-block-digest", source.get("WARC-Block-Digest") or digest(block))]
    text = None
    data = _decoded(payload, named) if kind.startswith("text/") or "html" in kind else None
    if data is not None:
        page = _page(data, kind)
        title = next(elements(page[:page.rfind(">") + 1], _TITLE), None) if "html" in kind else None
        if title:
            about.append(("title", " ".join(html.unescape(_TAG.sub("", page[title[1]:title[2]])).split())))
        text = readable_text(page) if "html" in kind else page
    fields_block = "".join(f"{name}: {value}\r\n" for name, value in about).encode()
    records = [_record("metadata", source, "application/warc-fields", fields_block)]
    if text is not None:
        records.append(_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    return records


def serialized(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive_records(responses: DataFrame) -> DataFrame:
    """Linked ``metadata`` and ``conversion`` records of WARC ``response`` records.

    ``responses`` has ``source_id`` (a number of the caller's, passed on), ``headers``
    (the record's WARC headers) and ``block`` (the whole HTTP response). Records of
    other types are passed over. A response that is not text, or in a coding that cannot be read, gets metadata only; a
    NULL block counts as empty; headers that the source lacks are left out. Repeated
    responses give repeated records. Returns ``source_id``, ``headers``, ``block``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, headers, blocks = [], [], []
            for source, fields, block in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for found, content in derive(dict(fields or ()), block or b""):
                    ids.append(source)
                    headers.append(list(found.items()))
                    blocks.append(content)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(headers, pa.map_(pa.string(), pa.string())),
                 pa.array(blocks, pa.binary())], names=["source_id", "headers", "block"])

    return (responses.select("source_id", "headers", "block")
            .filter(F.coalesce(F.try_element_at("headers", F.lit("WARC-Type")), F.lit("")) == "response")
            .mapInArrow(run, RECORDS))
