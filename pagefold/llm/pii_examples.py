"""Synthetic annotated sentences for training a PII detector when no labelled data is available.

All values are generated randomly from templates, so no real personal data is used.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from pagefold.llm.pii_spans import NON_PII_CUES, KINDS, PII_CUES, Span, passes_luhn

# Alphabet for each template placeholder. ``~`` is a random word, and a leading ``!`` requests valid check digits.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "*": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "?": string.ascii_letters + string.digits,
}
# Formats that are PII in any context, except for a bare number that follows a non-PII cue.
_PII_TEMPLATES = {
    "email": "~.~##@~.~|é~@~ü.de|~ @ ~.com|~ [at] ~ [dot] org|~(at)~.net|~ at ~ dot com|~.~ {at} ~ {dot} co {dot} uk",
    "ip": "1##.#.%#.1##|%#.1##.20#.#|1##[.]%#[.]#[.]%#|2001:db8::****:**|fe80::*|2***:***:****:**:****:****:***:****",
    "card": "!4###############|!5###.####.####.####|!3### ###### #####|################|#### #### #### ####"
    "|####-####-####-####",
    "phone": "(%##) %##-####|%##-%##-####|%##.%##.####|+1 (###) ###-####|1-8##-###-####|0# ## ## ## ##|0#.##.##.##.##"
    "|0### #######|0##/#######|(0##) #### ####|+%# ### ######|+%#########|0#### ######",
    "account": "!DE####################|!FR## #### #### #### #### #### ###|!GB## ^^^^ #### #### #### ##|###-##-####",
    "secret": "sk_????????????????????????|????????????????????????????????????????|~-????????????????????????????????",
}
# Formats that are PII only after a PII cue.
_AMBIGUOUS_TEMPLATES = {
    "card": "###############|##################",
    "phone": "%#########|%## ### ###|%##-####",
    "secret": "*" * 40
    + "|"
    + "*" * 32
    + "|"
    + "*" * 64
    + "|********-****-****-****-************|~##|?????#???|~#!~",
}
_NON_PII_TEMPLATES = (
    "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|19## 19## 20##|1#:2#:3#|20##-0#-2# 1#:4#:0#|% ### ###|%#.###.###|%####"
    "|%#####|%###.##|%#######|#.##############|978##########|978-#-###-#####-#|16########|17###########|%#-%#-%#"
    "|0000000000000000|1000000000000000|%# %# %# %# %#|%##.%##.%##.9##|~ at ~.com|~ at ~.~|~_~_~_~_20##|~-~-~-~-#|~~~~#"
    "|~ at the dot ~|~ at ~ dot ~|~ at ~.org"
)
_CUE_SEPARATORS = (" ", " ", ": ", " = ", "=", ' = "', ": '", " is ", " no. ")
_ENDINGS = (" ", " ", " ", ". ", ", ", "\n", "!! ", ") ", " | ")


def generate_synthetic_annotations(
    n_texts: int = 6000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``(text, spans)`` pairs. Each short text has one annotated PII value or one unannotated hard negative."""
    rng = random.Random(seed)
    for _ in range(n_texts):
        kind, templates, cue = _sample_case(rng)
        value = _fill_template(rng.choice(templates.split("|")), rng)
        separator = rng.choice(_CUE_SEPARATORS)
        if rng.random() < 0.15 and "?" not in templates:
            value = value.upper()
        prefix = (
            " ".join(
                [
                    *(_random_word(rng) for _ in range(rng.randrange(5))),
                    cue or _random_word(rng),
                ]
            )
            + separator
        )
        prefix = prefix if cue or rng.random() < 0.9 else ""
        # The trailing number triggers candidate generation for values that match no trigger pattern themselves.
        suffix = f"{separator.strip(' :=isno.')}{rng.choice(_ENDINGS)}{_random_word(rng)} {rng.randrange(100)}"
        yield prefix + value + suffix, (
            [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _sample_case(rng: random.Random) -> tuple[str | None, str, str | None]:
    """Sample a PII kind (``None`` for a negative), the templates to choose from, and an optional preceding cue."""
    draw, has_cue = rng.random(), rng.random() < 0.4
    non_pii_cue = rng.choice(NON_PII_CUES)
    if draw < 0.35:
        kind = rng.choice([*KINDS, "phone", "card"])
        return (
            kind,
            _PII_TEMPLATES[kind],
            rng.choice(PII_CUES[kind]) if has_cue else None,
        )
    if draw < 0.40:
        return None, _PII_TEMPLATES["card"].replace("!", ""), non_pii_cue
    kind = rng.choice([*_AMBIGUOUS_TEMPLATES, "secret"])
    if draw < 0.53:
        return kind, _AMBIGUOUS_TEMPLATES[kind], rng.choice(PII_CUES[kind])
    return (
        None,
        _AMBIGUOUS_TEMPLATES[kind] if draw < 0.68 else _NON_PII_TEMPLATES,
        non_pii_cue if has_cue else None,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(
        _random_word(rng) if char == "~" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )
    if not template.startswith("!"):
        return value
    if value[1].isdigit():
        candidates = (value[1:-1] + digit for digit in string.digits)
        return next(
            card
            for card in candidates
            if passes_luhn("".join(filter(str.isdigit, card)))
        )
    country, account = value[1:3], value[5:]
    number = int(
        "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
        + "00"
    )
    return f"{country}{98 - number % 97:02}{account}"


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bcdfglmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )
