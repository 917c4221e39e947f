"""Generate PII training data for an unlabelled corpus by inserting synthetic mentions into its text.

All names, numbers and secrets are randomly generated, not real personal data. Hard negatives with
similar formats, such as product names, checksums and dates, are also inserted, without a label.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import chain
from random import Random
from typing import NamedTuple

from tablewright.llm.pii_features import CUES, GIVEN_NAMES
from tablewright.llm.pii_patterns import Span
from tablewright.llm.stop_words import STOP_WORDS

Example = tuple[str, list[Span]]

BACKGROUND_WORDS = 150
# In these templates, 9 is a placeholder for a digit and A for an uppercase letter.
_STANDALONE_NUMBER_FORMATS = [
    "9999999999999999",
    "999999999999999",
    "999-99-9999",
    "999-999-9999",
]
_CUED_NUMBER_FORMATS = [
    "999-9999",
    "99999999",
    "999999999",
    "0999 9999999",
    "AA9999999",
    "99 99 99 99 99",
]
_CUED_NUMBER_FORMATS += [
    "9999 9999 9999 9999",
    "AA99 9999 9999 9999 9999 99",
    *_STANDALONE_NUMBER_FORMATS,
]
_NON_PII_NUMBER_FORMATS = [
    "9",
    "99",
    "999",
    "2099",
    "99999",
    "9.9",
    "99.99",
    "9.99.9",
    "2099-09-19",
]
_NON_PII_NUMBER_FORMATS += [
    "9999999",
    "99999999",
    "99 999",
    "A9",
    "AA-999",
    "AAA",
    "AA AA-AA 9.9",
]
_NON_PII_NUMBER_FORMATS += ["999.9999", "9.999.999", "999-9999", "1999-2099"]
_CUE_SEPARATORS = [": ", " = ", "=", ' = "', ': "', " ", " is "]


class _Mention(NamedTuple):
    before: str
    value: str
    kind: str | None


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Return ``count`` texts with their PII spans, padding short backgrounds with filler words."""
    random = Random(seed)
    filler_words = sorted(STOP_WORDS)
    examples = []
    for i in range(count):
        background = backgrounds[i % len(backgrounds)] if backgrounds else ""
        # Drop words containing digits, since they could be unlabelled PII.
        words = [
            word for word in background.split(" ") if not any(map(str.isdigit, word))
        ]
        while len(words) < BACKGROUND_WORDS:
            words += _random_sentence(filler_words, random).split()
        examples.append(_generate_example(words[:BACKGROUND_WORDS], random))
    return examples


def _generate_example(words: Sequence[str], random: Random) -> Example:
    phrases = [[_Mention("", word, None)] for word in words]
    for generator in random.choices(
        [
            _generate_name_mentions,
            _generate_number_mentions,
            _generate_secret_mentions,
            _generate_negative_mentions,
        ],
        [3, 2, 2, 14],
        k=10,
    ):
        for mention in generator(random):
            # The end of a name would be ambiguous if a capitalised word followed it directly.
            suffix = [_Mention("", "and", None)] if mention.value[-1].isalpha() else []
            phrases.insert(random.randint(0, len(phrases)), [mention, *suffix])
    text, spans = "", []
    for prefix, value, kind in chain.from_iterable(phrases):
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + '"' * prefix.count('"') + " "
    return text, spans


def _generate_name_mentions(random: Random) -> Iterator[_Mention]:
    surname = _random_word(random).title()
    use_known_name = random.random() < 0.5
    full_name = f"{(random.choice(GIVEN_NAMES) if use_known_name else _random_word(random)).title()} {surname}"
    title = random.choice(CUES["title"]).title() + random.choice([" ", ". "])
    first_mentions = [
        (title, surname),
        (title, full_name),
        (f"{_random_cue('greeting', random)} ", full_name),
        (_random_cue("role", random) + random.choice([": ", " is "]), full_name),
        *[("", full_name)] * (3 * use_known_name),
    ]
    yield _Mention(*random.choice(first_mentions), "name")
    for variant in random.choices(
        [surname, surname.upper()], [9, 1], k=random.randint(0, 4)
    ):
        yield _Mention("", variant, "name")


def _generate_number_mentions(random: Random) -> Iterator[_Mention]:
    if random.random() < 0.4:
        yield _Mention(
            "",
            _fill_template(random.choice(_STANDALONE_NUMBER_FORMATS), random),
            "number",
        )
        return
    number = _fill_template(random.choice(_CUED_NUMBER_FORMATS), random)
    cue = _random_cue("number", random) + random.choice([": ", " ", " is "])
    yield _Mention(cue, number, "number")
    for separator in random.choices(["-", ".", ""], k=random.randint(0, 2)):
        yield _Mention("", number.replace("-", separator), "number")


def _generate_secret_mentions(random: Random) -> Iterator[_Mention]:
    length = random.choice([10, 16, 20, 24, 32, 40, 64])
    alphanumeric = string.ascii_letters + string.digits
    alphabet = random.choice(
        [alphanumeric, string.hexdigits[:16], string.ascii_uppercase + string.digits]
    )
    secret = "".join(random.choices(alphabet, k=length - 1)) + random.choice(
        string.digits
    )
    omit_cue = alphabet == alphanumeric and length >= 20 and random.random() < 0.5
    cue = (
        ""
        if omit_cue
        else _random_cue("secret", random) + random.choice(_CUE_SEPARATORS)
    )
    yield _Mention(cue, secret, "secret")
    for _ in range(random.randint(0, 1)):
        yield _Mention("", secret, "secret")


def _generate_negative_mentions(random: Random) -> Iterator[_Mention]:
    neutral_cue = _random_cue("neutral", random) + random.choice(_CUE_SEPARATORS)
    proper_noun = " ".join(
        _random_word(random).title() for _ in range(random.choice([1, 1, 2, 3]))
    )
    prefix, value = random.choice(
        [
            ("", proper_noun),
            ("", _random_word(random).title()),
            ("", random.choice([proper_noun, proper_noun.upper()])),
            (random.choice(["the ", "in ", "of ", "la ", "der "]), proper_noun),
            *[("", _fill_template(random.choice(_NON_PII_NUMBER_FORMATS), random))] * 2,
            (
                neutral_cue,
                _fill_template(
                    random.choice(_NON_PII_NUMBER_FORMATS + _CUED_NUMBER_FORMATS[:3]),
                    random,
                ),
            ),
            (neutral_cue, random.randbytes(random.choice([4, 16, 20, 32])).hex()),
        ]
    )
    yield _Mention(prefix, value, None)
    for _ in range(random.choice([0, 0, 0, 1, 3])):
        yield _Mention("", value, None)


def _random_sentence(stop_words: Sequence[str], random: Random) -> str:
    words = random.choices(stop_words, k=random.randint(1, 15))
    return (
        " ".join(
            random.choice([word, _random_word(random)]) for word in words
        ).capitalize()
        + "."
    )


def _random_cue(kind: str, random: Random) -> str:
    return random.choice([str.lower, str.title])(random.choice(CUES[kind]))


def _random_word(random: Random) -> str:
    alphabets = ["bcdfghklmnprstvwz", "aeiou"] * 6
    return "".join(map(random.choice, alphabets[: random.randint(3, 12)]))


def _fill_template(template: str, random: Random) -> str:
    placeholders = {"9": string.digits, "A": string.ascii_uppercase}
    return "".join(random.choice(placeholders.get(char, char)) for char in template)
