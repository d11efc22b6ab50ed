"""Made-up values in loose formats, personal and not, to learn from what tells them apart."""

from __future__ import annotations

import random

# A 9 stands for any digit, an h for any hexadecimal one, an L for a digit that makes the Luhn sum valid, an X for one that does not.
PERSONAL = {
    "email": ["jo.h9@bücher.example", "anna_99@post.exämple", "kim@mail", "lee.99@intranet"],
    "ip": ["2001:db8:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "fd99:hhhh:hhh:h:hhhh:hhh:hh:hhhh"],
    "card": ["4999.9999.9999.999L", "5999  9999  9999  999L", "3799 999999 9999L", "34999999999999L", "3799-999999-9999L"],
    "phone": ["(999) 999-9999", "(999)999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "(099) 9999 9999", "099 99999999", "09 99 99 99 99", "0999-9999999"],
}
# Formats that say nothing by themselves: personal only after a word that names the kind.
BARE = {"phone": ["9999999999", "999-9999", "99999999", "999 9999"]}
OTHER = [
    "9999999", "99999999", "999999999", "9999999999", "99999999999", "999999999999", "9999999999999", "99999999999999",
    "999999999999999X", "9999 9999 9999 999X", "9999-9999-9999-999X", "9999.9999.9999.999X", "99999999999999X", "3799 999999 9999X",
    "2099-09-19", "2099-09-19 19:99", "19.09.2099", "19-09-1999", "1999-2099", "978-9-99-999999-9", "9789999999999", "9 999 999", "99 999 999", "999.999.999",
    "hh:hh:hh:hh:hh:hh", "19:99:99:99", "999.999.999.999.9", "9.9.9.9999", "@99", "9@9", "@@9", "x@", "999-9999",
    "hhhhhhhhhhhhhhhh9999999hhhhhhhh", "hhhhhhhh999999999999hhhhhhhhhhhh", "hhhh99999999hhhhhhhh9999999999hh",
]
CUES = {
    "email": ["mail", "e-mail:", "write to", "contact"],
    "ip": ["ip", "address", "host", "from"],
    "card": ["card", "visa", "card no.", "credit card:", "amex"],
    "phone": ["call", "phone", "tel.", "tel:", "mobile", "fax", "call me at", "phone:", "ring"],
}
OTHER_CUES = ["order", "order no.", "order number", "invoice", "ref.", "id", "serial", "part", "isbn", "ticket", "account", "item", "#", "token =", "case"]


def _luhn_digit(digits: str) -> int:
    """The digit that completes a number to a valid Luhn sum."""
    return -sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _fill(form: str, rng: random.Random) -> str:
    out = ""
    for sign in form:
        if sign in "LX":
            check = _luhn_digit("".join(c for c in out if c.isdigit()))
            sign = str((check + (rng.randint(1, 9) if sign == "X" else 0)) % 10)
        elif sign == "9":
            sign = rng.choice("0123456789")
        elif sign == "h":
            sign = rng.choice("0123456789abcdef")
        out += sign
    return out


def made_up_texts(contexts: list[tuple[str, str]], n: int, seed: int = 1) -> list[tuple[int, str, str, int, int]]:
    """``number, text, kind, start, end``: values placed between real contexts; the kind is empty if the value is not personal."""
    rng, rows = random.Random(seed), []
    for number in range(n):
        kind = rng.choice(list(PERSONAL)) if rng.random() < 0.4 else rng.choice(["phone", ""])
        cue = ""
        if not kind:
            # Also what looks personal is not if it is named as something else.
            named = rng.random() < 0.3
            form = rng.choice(PERSONAL["phone"] + BARE["phone"] if named else OTHER)
            cue = rng.choice(OTHER_CUES) if named or rng.random() < 0.5 else ""
        elif kind in BARE and rng.random() < 0.3:
            form, cue = rng.choice(BARE[kind]), rng.choice(CUES[kind])
        else:
            form = rng.choice(PERSONAL[kind])
            cue = rng.choice(CUES[kind]) if rng.random() < 0.5 else ""
        before, after = rng.choice(contexts)
        before = f"{before} {cue} " if cue else f"{before} "
        value = _fill(form, rng)
        rows.append((number, f"{before}{value} {after}", kind, len(before), len(before) + len(value)))
    return rows
