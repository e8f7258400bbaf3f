"""Parse a recorded HTTP response into its headers, payload digest, page text and links."""

import base64
import hashlib
import html
import re
import zlib
from typing import NamedTuple

# Maximum decompressed body size. A response that exceeds it is reported as an error.
MAX_BODY_BYTES = 2**28

_HTTP_HEAD = re.compile(rb"(HTTP/[^\n]*+(?:\n[^\r\n][^\n]*+)*+)(?:\n\r?\n?)?")
_CHUNK_HEADER = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,15})[^\r\n]*\r\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# The rest of a tag after its name. A quoted attribute value may contain the closing bracket.
_TAG_REST = r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+>"""
# HTML elements that start a new line in the extracted text.
_BLOCK_TAG_NAMES = (
    "p|li|div|br|h[1-6]|ul|ol|dl|dt|dd|table|tr|td|th|pre|hr|blockquote|figure|figcaption|form"
    "|address|article|aside|footer|header|main|nav|section"
)
_NON_VISIBLE_HTML = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)(?:\s[^<>]*+)?>(.*?)(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{_BLOCK_TAG_NAMES})(?![\w-]){_TAG_REST}", re.IGNORECASE
)
_TAG = re.compile(rf"</?[a-zA-Z!?]{_TAG_REST}")
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)


class Response(NamedTuple):
    """A parsed HTTP response. `text` is None unless the payload is readable HTML or plain text."""

    http_head: str | None
    payload_digest: str
    digest_matches: bool | None
    title: str | None = None
    text: str | None = None
    links: list[str] | None = None
    error: str | None = None


def read_response(block: bytes, declared_digest: str | None) -> Response:
    """Parse a response record's block. Without an HTTP head, the whole block is the payload."""
    match = _HTTP_HEAD.match(block)
    head, payload = (match[1].rstrip(), block[match.end() :]) if match else (b"", block)
    http_head = head.decode(errors="replace")
    header_lines = (line.partition(":") for line in http_head.lower().split("\n")[1:])
    headers = {name: value.strip() for name, _, value in header_lines}
    body = (
        _dechunk(payload)
        if "chunked" in headers.get("transfer-encoding", "")
        else payload
    )

    digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    digest_matches = declared_digest == digest or _verify_digest(
        {body, payload}, declared_digest or ""
    )
    response = Response(http_head or None, digest, digest_matches)
    media_type = headers.get("content-type", "text/html").partition(";")[0].strip()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return response
    try:
        content = _decode_body(
            _decompress(body, headers.get("content-encoding", "")), head
        )
    except (ValueError, zlib.error) as error:
        return response._replace(error=str(error))
    if media_type == "text/plain":
        return response._replace(text=content)
    title, text, links = parse_html(content)
    return response._replace(title=title, text=text, links=links)


def parse_html(page: str) -> tuple[str | None, str, list[str]]:
    """Extract a page's title, visible text (one line per block element) and link targets."""
    parts = _NON_VISIBLE_HTML.split(page)
    hidden_elements = zip(parts[1::3], parts[2::3])
    titles = (text for tag, text in hidden_elements if (tag or "").lower() == "title")
    visible_html = "".join(parts[::3])
    # NUL is not valid in HTML text, so it can delimit blocks while whitespace is collapsed.
    delimited = _TAG.sub("", _BLOCK_TAG.sub("\0", visible_html.replace("\0", "")))
    lines = map(str.strip, _to_plain_text(delimited).split("\0"))
    links = [html.unescape("".join(groups)) for groups in _LINK.findall(visible_html)]
    return (
        next(map(_to_plain_text, titles), None),
        "\n".join(filter(None, lines)),
        links,
    )


def _to_plain_text(fragment: str) -> str:
    return " ".join(html.unescape(fragment).split())


def _verify_digest(payloads: set[bytes], declared_digest: str) -> bool | None:
    """Return whether any payload matches the declared digest, or None for an unknown algorithm.

    Accepts multiple payloads because crawlers may hash before or after dechunking.
    """
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digests = (hashlib.new(algorithm, payload).digest() for payload in payloads)
    encoded_digests = (
        encoded
        for raw in digests
        for encoded in (raw.hex(), base64.b32encode(raw).decode())
    )
    return any(
        expected.rstrip("=") == encoded.lower().rstrip("=")
        for encoded in encoded_digests
    )


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. A payload the crawler already dechunked is unchanged."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER.match(payload, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(payload[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    body = decompressor.decompress(body, MAX_BODY_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"the body unpacks to more than {MAX_BODY_BYTES} bytes")
    return body


def _decode_body(body: bytes, head: bytes) -> str:
    """Decode using the charset in the HTTP headers or the first 1024 body bytes, else UTF-8."""
    charset_match = _CHARSET.search(head) or _CHARSET.search(body, 0, 1024)
    try:
        content = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
        content.encode()
    except (LookupError, UnicodeError):
        content = body.decode(errors="replace")
    return content.removeprefix("\N{BYTE ORDER MARK}")
