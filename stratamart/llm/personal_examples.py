"""Generate labelled sentences to train the span model when no training data is available. All values are synthetic.

Each sentence contains a PII value or a hard negative, often preceded by cue words that indicate which it is. In the
templates, `#` is any digit, `N` a digit from 2 to 9, `H` a hexadecimal digit and `W` a word.
"""

from __future__ import annotations

import string
from random import Random

from stratamart.llm.personal_patterns import extract_digits, iban_remainder, passes_luhn
from stratamart.llm.spans import Span

Example = tuple[str, list[Span]]

# Per kind: cue words, unambiguous templates, and ambiguous templates that count as PII only after a cue.
_POSITIVE_TEMPLATES = {
    "spelled_email": (
        ["email", "mail me", "write to", "contact"],
        [
            "W [at] W [dot] com",
            "W(at)W(dot)org",
            "W.W at W dot net",
            "W {at} W.de",
            "W AT W DOT edu",
            "W @ W.com",
        ],
        ["W at W.com", "W.W at W.org"],
    ),
    "long_ip": (
        ["address", "client", "login from", "host"],
        [
            "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
            "2HHH:HHH::HHHH:HHH:HHHH",
            "2HHH:HHH:H:HH::H",
            "2HHH:HHH::H",
        ],
        [],
    ),
    "other_card": (
        ["card", "credit card", "card number", "visa", "paid with card"],
        [
            *["37## ###### #####", "34#############", "36## ###### ####"],
            *[
                "4###############",
                "5###############",
                "4###.####.####.####",
                "5###/####/####/####",
            ],
        ],
        ["4### #### #### ####", "5###-####-####-####", "4###############"],
    ),
    "local_phone": (
        [
            "phone",
            "call",
            "call me on",
            "tel",
            "mobile",
            "fax",
            "phone number",
            "telefon",
        ],
        [
            *[
                "(N##) N##-####",
                "1 (N##) N##-####",
                "N##-N##-####",
                "1-N##-N##-####",
                "N##.N##.####",
            ],
            *["0# ## ## ## ##", "0## #### ####"],
        ],
        [
            "N##N######",
            "N##-####",
            "0### #######",
            "N## ### ###",
            "0##########",
            "N## N## ####",
        ],
    ),
    "ssn": (
        ["ssn", "social security", "social security number", "taxpayer"],
        ["###-##-####"],
        ["#########", "### ## ####"],
    ),
    "iban": (
        ["iban", "account", "transfer to"],
        [
            "DE## #### #### #### #### ##",
            "FR#########################",
            "GB## BANK #### #### #### ##",
        ],
        [],
    ),
}
# Cue words and templates for non-PII values.
_NEGATIVE_TEMPLATES = (
    (
        [
            "order",
            "order number",
            "invoice",
            "tracking",
            "serial number",
            "ticket",
            "part",
            "reference",
        ],
        [
            "#########",
            "##########",
            "################",
            "###-####",
            "####-####-####",
            "AB##########",
            "#############",
        ],
    ),
    (
        ["on", "date", "since", "updated"],
        ["20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19##-20##", "20##-0#-2# 1#"],
    ),
    (
        ["total", "price", "population", "about"],
        ["N ### ###", "N## ### ###", "N.###.###", "N######", "#.########"],
    ),
    (
        ["isbn", "doi", "version", "build"],
        ["978-#-###-#####-#", "10.####/######", "#.##.#####", "0-###-#####-#"],
    ),
    (
        ["time", "ratio", "scope"],
        ["1#:##:##", "N:N:N", "add::face", "HH:HH:HH", "17########", "17###########"],
    ),
    (
        ["values", "scores", "pages"],
        [
            "## ## ## ##",
            "# # # # # # #",
            "#### #### ####",
            "####-####",
            "N##.N##.N##.##",
        ],
    ),
    (
        ["see", "available", "hosted"],
        ["W at W.com", "W at www.W.org", "W at W dot W", "W at ##.##", "W @ #.##"],
    ),
)


def generate_synthetic_examples(count: int = 6000, seed: int = 0) -> list[Example]:
    rng = Random(seed)
    return [
        (
            _generate_positive_example(rng)
            if index % 2
            else _generate_negative_example(rng)
        )
        for index in range(count)
    ]


def _generate_positive_example(rng: Random) -> Example:
    kind = rng.choice(list(_POSITIVE_TEMPLATES))
    cues, unambiguous_templates, ambiguous_templates = _POSITIVE_TEMPLATES[kind]
    template = rng.choice(unambiguous_templates + ambiguous_templates)
    value = _fill_template(template, rng)
    if template in ambiguous_templates:
        return _build_sentence(rng, rng.choice(cues), value, kind)
    cue = rng.choice(cues) if rng.random() < 0.5 else ""
    return _build_sentence(rng, cue, _with_check_digits(kind, value), kind)


def _generate_negative_example(rng: Random) -> Example:
    cues, templates = rng.choice(_NEGATIVE_TEMPLATES)
    if rng.random() < 0.1:
        # Part and order numbers can have the same format as phone numbers or SSNs.
        cues = _NEGATIVE_TEMPLATES[0][0]
        templates = _POSITIVE_TEMPLATES[rng.choice(["local_phone", "ssn"])][1]
        return _build_sentence(
            rng, rng.choice(cues), _fill_template(rng.choice(templates), rng), None
        )
    cue = rng.choice(cues) if rng.random() < 0.5 else ""
    return _build_sentence(rng, cue, _fill_template(rng.choice(templates), rng), None)


def _build_sentence(rng: Random, cue: str, value: str, kind: str | None) -> Example:
    prefix = "".join(f"{_word(rng)} " for _ in range(rng.randrange(4)))
    prefix += cue + rng.choice([" ", ": ", " is "]) if cue else ""
    suffix = rng.choice(
        ["", ".", ",", f" {_word(rng)}", f". {_word(rng)} {_word(rng)}"]
    )
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )


def _word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    charsets = {"#": string.digits, "N": string.digits[2:], "H": string.hexdigits[:16]}
    return "".join(
        _word(rng) if char == "W" else rng.choice(charsets.get(char, char))
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "other_card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    return value
