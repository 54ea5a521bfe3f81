"""A plain-Python reading of the stage's load dialect, used as the brute-force check."""

from __future__ import annotations

import datetime as dt
import re

NULL_TOKENS = {"", "NULL", "\\N"}
FIELDS = ("title", "source", "publishedAt", "url")
_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(?:Z|[+-]\d{2}:\d{2})?$")
_WS = " \t"


def records(text: str) -> list[list[str]]:
    """Split text into records of fields; quoted fields keep their spaces and may span lines."""
    out, fields, i, n = [], [], 0, len(text)
    line_has_content = False
    while i < n:
        j = i
        while j < n and text[j] in _WS:
            j += 1
        if j < n and text[j] == '"':
            j += 1
            buf = []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            while j < n and text[j] in _WS:
                j += 1
            value = "".join(buf)
            line_has_content = True
        else:
            k = j
            while k < n and text[k] not in ",\r\n":
                k += 1
            value = text[i:k].strip(_WS)
            if k > i:
                line_has_content = True
            j = k
        fields.append(value)
        if j < n and text[j] == ",":
            line_has_content = True
            i = j + 1
            if i == n:
                fields.append("")
                out.append(fields)
                fields = []
            continue
        # end of line or of text
        if line_has_content:
            out.append(fields)
        fields, line_has_content = [], False
        if j < n and text[j] == "\r":
            j += 1
        if j < n and text[j] == "\n":
            j += 1
        i = j
    if fields and line_has_content:
        out.append(fields)
    return out


def typed_fields(fields: list[str]) -> dict:
    vals = (fields + [None] * 4)[:4]
    return {k: (None if v is None or v in NULL_TOKENS else v) for k, v in zip(FIELDS, vals)}


def load_time(text: str | None):
    """The load's conversion; ``False`` when the text does not convert."""
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return False
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micro = int((frac or "0")[:6].ljust(6, "0"))
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)
    except ValueError:
        return False


def parse_file(path: str, content: bytes) -> list[dict]:
    rows = []
    for no, fields in enumerate(records(content.decode("utf-8", errors="replace")), start=1):
        rows.append({"file": path, "record_no": no, **typed_fields(fields)})
    return rows
