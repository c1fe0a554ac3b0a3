"""Invented personal data in many spellings, and text that only looks like it, to train a tagger."""

from __future__ import annotations

import random
import re

#: What stands for the at sign and for the dots of an address.
_ADDRESS_STYLES = (
    ("@", "."), (" @ ", "."), (" @ ", " . "), (" at ", " dot "), ("[at]", "."), (" [at] ", "."), ("(at)", "(dot)"),
    ("[at]", "[dot]"), (" (at) ", " dot "), (" [at] ", " [dot] "), (" (at) ", " (dot) "),
)
_IP_DOTS = ("[.]", " . ", " dot ", "[dot]", " [.] ")
_PHONE_GROUPS = ((3, 3, 4), (2, 4, 4), (3, 4, 4), (4, 3, 3), (3, 2, 2, 3), (5, 5))


def _number(rng: random.Random, length: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(length))


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("aeiou" if k % 2 else "bcdfghjklmnprstvw") for k in range(rng.randrange(2, 10)))


def _in_groups(digits: str, sizes: tuple[int, ...], *between: str) -> str:
    """Digits in groups of these sizes, and the rest in a last one; what stands between them takes turns."""
    written = ""
    for k, size in enumerate(sizes):
        group, digits = digits[:size], digits[size:]
        written += group + (between[k % len(between)] if digits else "")
    return written + digits


def invented(rng: random.Random, kind: str) -> str:
    """Data of a kind in its usual spelling."""
    if kind == "email":
        host = ".".join(_word(rng) for _ in range(rng.randrange(1, 3)))
        return f"{_word(rng)}{rng.choice(['.', '_', '', '-'])}{rng.choice([_word(rng), _number(rng, 2), ''])}@{host}.{rng.choice(['com', 'org', 'net', _word(rng)[:3]])}"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        return _in_groups(_number(rng, 16), (4, 4, 4), rng.choice([" ", "-", ""]))
    return f"+{rng.randrange(1, 99)} ({_number(rng, 3)}) {_number(rng, 3)}-{_number(rng, 4)}"


def respelled(rng: random.Random, kind: str, data: str) -> str:
    """The same data in another spelling."""
    digits = re.sub("[^0-9]", "", data)
    if kind == "email":
        name, host = data.split("@", 1)
        at, dot = rng.choice(_ADDRESS_STYLES)
        if rng.random() < 0.2:
            name += rng.choice("éßñøж")
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return data.replace(".", rng.choice(_IP_DOTS))
    if kind == "card":
        return _in_groups(digits, rng.choice([(4, 4, 4, 4), (4, 6, 5)]), *rng.choices([".", "/", "  ", "_", " - ", " . "], k=rng.choice([1, 1, 2])))
    between = rng.choices([" ", "-", ".", "/", " - "], k=rng.choice([1, 1, 2]))
    if rng.random() < 0.3:
        return f"({digits[-10:-7]}) {digits[-7:-4]}{between[0]}{digits[-4:]}"
    return rng.choice(["", "", "00"]) + _in_groups(digits[-rng.choice([10, 10, 11]) :], rng.choice(_PHONE_GROUPS), *between)


def look_alike(rng: random.Random) -> str:
    """Numbers, times and phrases that are not personal data."""
    n = lambda length: _number(rng, length)
    day = f"20{n(2)}-0{rng.randrange(1, 9)}-1{n(1)}"
    return rng.choice(
        [
            f"{day} 1{n(1)}:{n(2)}:{n(2)}", day, f"1{n(1)}/0{rng.randrange(1, 9)}/20{n(2)}", f"20{n(2)} - 20{n(2)}",
            n(rng.randrange(1, 14)), f"{n(2)}.{n(3)}", f"v{n(1)}.{n(1)}.{n(2)}", f"{n(1)},{n(3)},{n(3)},{n(3)}",
            f"{n(3)}, {n(3)}, {n(4)}", f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}", f"{n(4)} - {n(4)}", f"{n(2)} {n(2)} {n(2)}",
            f"@{_word(rng)}", f"{_word(rng)} at {_word(rng)}", f"{_word(rng)} at {_word(rng)}. {_word(rng)}", f"{_word(rng)} (at {_word(rng)})",
            f"{_word(rng)}.{_word(rng)}", f"the dot {_word(rng)}", f"{n(2)} at {n(1)}", "".join(rng.choice("0123456789abcdef") for _ in range(32)),
        ]
    )
