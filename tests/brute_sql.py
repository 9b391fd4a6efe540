"""A plain character scanner for view text, used only to check the DataFrame jobs.

It walks the text once with an explicit stack of parenthesised scopes, so it
shares no code or technique with the token-table jobs it checks.
"""

from __future__ import annotations

WS = " \t\n\x0b\f\r"
CLAUSES = {"SELECT", "FROM", "WHERE", "GROUP", "HAVING", "ORDER", "LIMIT", "UNION", "INTERSECT", "EXCEPT",
           "MINUS", "WINDOW", "QUALIFY", "SORT", "CLUSTER", "DISTRIBUTE", "WITH", "OFFSET"}
NOT_RELATIONS = {"LATERAL", "VALUES", "SELECT", "WITH", "TABLE", "UNNEST"}


def _word(c):
    return c.isalnum() or c in "_$"


def tokens(text: str) -> list:
    """(kind, text, offset) for every token; the texts join back to the input."""
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in "'\"":
            j = i + 1
            while j < n and text[j] != c:
                j += 2 if text[j] == "\\" else 1
            if j < n:
                out.append(("str", text[i:j + 1], i))
                i = j + 1
                continue
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            if j >= 0:
                out.append(("comment", text[i:j + 2], i))
                i = j + 2
                continue
        elif text.startswith("--", i):
            j = text.find("\n", i)
            j = n if j < 0 else j
            out.append(("comment", text[i:j], i))
            i = j
            continue
        elif c in WS:
            j = i
            while j < n and text[j] in WS:
                j += 1
            out.append(("ws", text[i:j], i))
            i = j
            continue
        elif c == "`" or _word(c):
            j = _part_end(text, i)
            if j is not None:
                while j < n and text[j] == "." and j + 1 < n and _part_end(text, j + 1) is not None:
                    j = _part_end(text, j + 1)
                out.append(("name", text[i:j], i))
                i = j
                continue
        out.append(("punct", c, i))
        i += 1
    return out


def _part_end(text, i):
    n = len(text)
    if i >= n:
        return None
    if text[i] == "`":
        j = i + 1
        while True:
            k = text.find("`", j)
            if k < 0:
                return None
            if k + 1 < n and text[k + 1] == "`":
                j = k + 2
                continue
            return k + 1
    if _word(text[i]):
        j = i
        while j < n and _word(text[j]):
            j += 1
        return j
    return None


def parts(name: str) -> list:
    out, i = [], 0
    while i < len(name):
        if name[i] == "`":
            j = _part_end(name, i)
            out.append(name[i + 1:j - 1].replace("``", "`"))
            i = j
        else:
            j = name.find(".", i)
            j = len(name) if j < 0 else j
            out.append(name[i:j])
            i = j
        if i < len(name) and name[i] == ".":
            i += 1
    return out


def body_start(toks) -> int | None:
    depth = 0
    for k, (kind, t, off) in enumerate(toks):
        if t == "(" and kind == "punct":
            depth += 1
        elif t == ")" and kind == "punct":
            depth -= 1
        elif kind == "name" and t.upper() == "AS" and depth == 0 and k + 1 < len(toks):
            nk, nt, _ = toks[k + 1]
            if nk == "ws" or (nk == "punct" and nt == "("):
                return k
    return None


def normalized(full_name: str, ddl: str) -> str | None:
    toks = tokens(ddl)
    b = body_start(toks)
    if b is None:
        return None
    return "CREATE VIEW " + full_name.split(".", 1)[1] + " " + ddl[toks[b][2]:]


def references(ddl: str, namespace: str) -> list:
    """(token index, 'db.name') of every relation the body reads."""
    toks = tokens(ddl)
    b = body_start(toks)
    if b is None:
        return []
    sig = [(k, kind, t) for k, (kind, t, _) in enumerate(toks) if kind not in ("ws", "comment")]
    stack = [{"clause": None, "ctes": set(), "await": None, "body_of": None}]
    found = []
    for s, (k, kind, t) in enumerate(sig):
        prev = sig[s - 1][2].upper() if s > 0 and sig[s - 1][1] == "name" else (sig[s - 1][2] if s > 0 else None)
        nxt = sig[s + 1][2].upper() if s + 1 < len(sig) and sig[s + 1][1] == "name" else (sig[s + 1][2] if s + 1 < len(sig) else None)
        top = stack[-1]
        if kind == "punct" and t == "(":
            body_of = top["await"] if (prev == "AS" and top["await"]) else None
            if body_of:
                top["await"] = None
            stack.append({"clause": None, "ctes": set(), "await": None, "body_of": body_of})
            continue
        if kind == "punct" and t == ")":
            if len(stack) > 1:
                frame = stack.pop()
                if frame["body_of"]:
                    stack[-1]["ctes"].add(frame["body_of"])
            continue
        if kind != "name" or k <= b:
            continue
        up = t.upper()
        if (prev == "WITH" or (prev == "," and top["clause"] == "WITH")) and nxt in ("AS", "("):
            top["await"] = t.lower()
        elif ((prev in ("FROM", "JOIN") or (prev == "," and top["clause"] == "FROM"))
              and nxt != "(" and up not in NOT_RELATIONS):
            p = [x.lower() for x in parts(t)]
            if len(p) == 1:
                if not any(p[0] in f["ctes"] for f in stack):
                    found.append((k, namespace.lower() + "." + p[0]))
            else:
                found.append((k, p[-2] + "." + p[-1]))
        if up in CLAUSES:
            top["clause"] = up
    return found


def dependencies(full_name: str, namespace: str, ddl: str) -> set:
    own = full_name.split(".", 1)[1].lower()
    return {d for _, d in references(ddl, namespace) if d != own}


def column_list(ddl: str) -> list:
    """(col_pos, col_name, col_comment) of the header's column list, if one follows the view name."""
    toks = tokens(ddl)
    b = body_start(toks)
    head = toks[:b] if b is not None else toks
    sig = [(kind, t) for kind, t, _ in head if kind not in ("ws", "comment")]
    start = None
    for i in range(1, len(sig)):
        if sig[i][0] == "name" and sig[i - 1][0] == "name" and sig[i - 1][1].upper() == "VIEW":
            start = i + 1
            break
    if start is None or start >= len(sig) or sig[start] != ("punct", "("):
        return []
    items, depth, cur = [], 0, []
    for kind, t in sig[start + 1:]:
        if kind == "punct" and t == "(":
            depth += 1
        elif kind == "punct" and t == ")":
            if depth == 0:
                break
            depth -= 1
        if depth == 0 and kind == "punct" and t == ",":
            items.append(cur)
            cur = []
            continue
        cur.append((kind, t))
    items.append(cur)
    out = []
    for pos, item in enumerate(items):
        names = [t for kind, t in item if kind == "name"]
        if not names:
            continue
        comment = None
        for k in range(1, len(item)):
            if item[k][0] == "str" and item[k - 1][0] == "name" and item[k - 1][1].upper() == "COMMENT":
                comment = item[k][1][1:-1]
                break
        out.append((pos, parts(names[0])[0], comment))
    return out
