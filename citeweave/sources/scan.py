"""Split a JSON array text into its top-level elements.

A small per-text helper: it only tracks strings, nesting depth and commas so
that a cut-off or damaged dump can be cut into whole records; all parsing and
type checks happen in Spark. Strings are skipped with one regular expression,
so braces and brackets inside them do not count.
"""

from __future__ import annotations

import re

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],]|"', re.S)
_WS = " \t\r\n"


def split_array(body: str | None) -> tuple[bool, list[tuple[int, str, str]]]:
    """Cut ``body`` into ``(element_no, kind, text)`` items.

    ``kind`` is ``element`` for each top-level element whose text is complete
    (an object or array closed at depth 0, or a scalar followed by ',' or ']'),
    and ``rest`` for what follows the last complete element, less white space,
    one comma and the array's closing ']', when not empty. A text that does not
    start with '[' (after an optional byte-order mark and white space) gives a
    single ``rest`` item 0. The flag is true when the text is exactly one closed
    array with nothing but white space after it.
    """
    if body is None:
        return False, [(0, "rest", "")]
    i = 1 if body.startswith("﻿") else 0
    n = len(body)
    while i < n and body[i] in _WS:
        i += 1
    if i >= n or body[i] != "[":
        return False, [(0, "rest", body[i:].strip(_WS))]
    items: list[tuple[int, str, str]] = []
    depth = 0
    start = -1  # start of the element being read
    last_end = i + 1  # end of the last complete element
    closed = -1  # index of the array's closing ']'
    prev = i + 1
    filled = False  # the current slot (after '[' or ',') holds an element
    commas = 0
    well_formed = True

    def scalar_start(gap_from: int, gap_to: int) -> int:
        for k in range(gap_from, gap_to):
            if body[k] not in _WS:
                return k
        return -1

    for m in _TOKEN.finditer(body, i + 1):
        tok, pos = m.group(), m.start()
        if depth == 0 and start < 0 and not filled:
            k = scalar_start(prev, pos)
            if k >= 0:
                start, filled = k, True
        prev = m.end()
        if tok == '"':
            break  # an unterminated string: the text is cut inside it
        if tok.startswith('"') or tok in "{[":
            if depth == 0 and start < 0:
                if filled:
                    well_formed = False  # two values with no comma between
                start, filled = pos, True
            if tok in "{[":
                depth += 1
            continue
        elif tok in "}]":
            if depth == 0:
                if tok == "]":
                    if start >= 0:
                        items.append((len(items), "element", body[start:pos].rstrip(_WS)))
                        last_end = pos
                        start = -1
                    elif commas and not filled:
                        well_formed = False  # a trailing comma
                    closed = pos
                break  # a stray '}' at the top: damaged from here on
            depth -= 1
            if depth == 0:
                items.append((len(items), "element", body[start : pos + 1]))
                last_end = pos + 1
                start = -1
        elif tok == "," and depth == 0:
            if start >= 0:
                items.append((len(items), "element", body[start:pos].rstrip(_WS)))
                last_end = pos
            elif not filled:
                well_formed = False  # an empty slot: ",," or "[,"
            start, filled = -1, False
            commas += 1
    if closed >= 0:
        rest = body[last_end:closed] + body[closed + 1 :]
    else:
        rest = body[last_end:]
    rest = rest.strip(_WS)
    if rest.startswith(","):
        rest = rest[1:].strip(_WS)
    if rest:
        items.append((len(items), "rest", rest))
    valid = well_formed and closed >= 0 and body[closed + 1 :].strip(_WS) == "" and depth == 0
    return valid, items
