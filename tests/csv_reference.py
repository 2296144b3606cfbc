"""A plain-Python statement of the upload line rules, used as the tests' reference parser."""

from __future__ import annotations


def split_fields(text: str):
    """Fields of a line by the quote rule, or None when the line breaks it."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            j += 1
            if j < n and text[j] != ",":
                return None
            fields.append("".join(buf) if buf else None)
            if j >= n:
                return fields
            i = j + 1
        else:
            j = text.find(",", i)
            end = n if j < 0 else j
            field = text[i:end]
            fields.append(field if field else None)
            if j < 0:
                return fields
            i = j + 1


def classify(line: str, line_no: int, columns: list[str]):
    """(reason, field count, values, is_header) of one stored line."""
    no_cr = line[:-1] if line.endswith("\r") else line
    text = no_cr[1:] if line_no == 1 and no_cr.startswith("﻿") else no_cr
    if no_cr == "":
        return "empty", 0, None, False
    fields = split_fields(text)
    if fields is None:
        return "quote", 0, None, False
    if len(fields) != len(columns):
        return "field_count", len(fields), None, False
    return "ok", len(fields), fields, fields == columns
