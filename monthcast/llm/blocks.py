"""Text blocks of a web page with the path of elements around each."""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|template|noscript|svg|title)\b.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
      | <[!?][^>]*+(?:>|\Z)
      | </?[a-z][^>]*+\Z""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that style or link words inside a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """(path, text, linked characters) of each block that has text, in page order.

    The path names the open block elements, each followed by its class, id and role. References are decoded
    and white space becomes single spaces. Scripts, styles, comments and the title are no text.
    """
    blocks, stack, parts, linked, in_link, end = [], [], [], 0, False, 0

    def close():
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append((tuple(name for _, names in stack for name in names), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    html = html or ""
    for found in TOKEN.finditer(html):
        if found.start() > end:
            parts.append(html[end : found.start()])
            linked += in_link * (found.start() - end)
        end = found.end()
        if not found[3]:
            continue
        closing, tag = found[2], found[3].lower()
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if closing:
            if at := next((k for k in range(len(stack), 0, -1) if stack[k - 1][0] == tag), 0):
                del stack[at - 1 :]
        elif tag not in VOID:
            if stack and stack[-1][0] == "p" or stack and tag in SELF_CLOSING and stack[-1][0] == tag:
                stack.pop()
            names = [m[1] or m[2] or m[3] or "" for m in NAMES.finditer(found[4])]
            stack.append((tag, (tag, *re.split(r"[^a-z0-9]+", " ".join(names).lower().strip())) if any(names) else (tag,)))
    parts.append(html[end:])
    close()
    return blocks
