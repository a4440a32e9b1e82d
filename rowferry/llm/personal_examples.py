"""Template-based synthetic training data for the personal data tagger, for use when no labelled corpus is available.

All names, numbers and addresses are fictitious. Names and ordinary words are sampled from the same random syllables, so
the tagger can learn only from word shapes, context cues and repeated mentions, which generalise to any vocabulary.
"""

from __future__ import annotations

import random
import re

from rowferry.llm.personal_features import CUES
from rowferry.llm.spans import Span

# Templates mark each span to be tagged as ``<kind:value>``.
_MARKUP_PATTERN = re.compile(r"<(\w+):([^>]*)>")
_FIRST_MENTION_TEMPLATES = {
    "name": (
        "{Title}. <name:{Last}>",
        "{Title} <name:{Last}>",
        "{Title}. <name:{First} {Last}>",
        "{Greeting} <name:{First} {Last}>,",
        "{Greeting} <name:{Last}>,",
        "{Greeting} {Title}. <name:{Last}>,",
        "{Greeting}: <name:{First} {Last}>",
        "{Greeting},\n<name:{First} {Last}>",
        "{word} {naming} is <name:{First} {Last}>",
        "{naming} <name:{First} {Last}>",
        "{Naming}: <name:{First} {Last}>",
        "<name:{Given} {Last}>",
        "<name:{Given} {Last}>",
        "{word}. <name:{Given} {Last}>",
        "<name:{first}.{last}>@{word}.example",
        "<name:{last}>@{word}.example",
        "<name:{First} {Last}> (<name:{first}_{last}>@{word}.example)",
    ),
    "number": (
        "{number} <number:{digits}>",
        "{Number}: <number:{digits}>",
        "{number} {filler} <number:{digits}>",
        "{Number} {filler}: <number:{digits}>",
    ),
    "address": (
        "<address:{house} {Place} {Street}>",
        "at <address:{house} {Place} {Street}>,",
    ),
}
_LATER_MENTION_TEMPLATES = {
    "name": (
        "<name:{Last}>",
        "<name:{Last}>",
        "<name:{Last}>'s",
        "<name:{LAST}>",
        "{word}. <name:{Last}>",
    ),
    "number": ("<number:{digits}>",),
    "address": ("<address:{Place} {Street}>",),
}
# Hard negatives: phrases that partly resemble personal data but are not.
_HARD_NEGATIVE_TEMPLATES = (
    "{Last}",
    "{Last} {Place}",
    "{LAST}",
    "{Last} {Last} {Last} {Last}",
    "{LAST}! {LAST}!",
    "{digits}",
    "{house}",
    "{house} {Place}",
    "{Place} {small}.{small}",
    "{small}.{small}.{small}.{house}",
    "{house}-{small}-{small}",
    '{word} = "{word}{house}"',
    "{greeting} {word}",
    "{title} {word} {Last}",
    "{naming}. {Last}",
    "{greeting}. {Last}",
    "{naming} is {word}",
    "{number} {word}",
    "{number} {small}",
    "{filler} {digits}",
    "{filler} {Last}",
    "{word} {street}",
    "<name:{last}>.{small}@{word}.example {Word}",
    "{word} {filler}. {Last}",
    "{word} {filler}.\nA {word}",
)
_NOISE_TEMPLATES = (
    "{Last}",
    "{Last}",
    "{LAST}",
    "{word}",
    "{small}",
    "{small}.{small}",
    "{digits}",
    "{word}{small}",
)
_SEPARATORS = (" ", " ", ". ", ".\n", "\n", ", ", ": ", " | ", "-", ".", "/", "! ")
_NUMBER_FORMATS = "###-##-####,###-###-####,1 (###) ###-####,#########,X########,#### ######,##/##/####".split(
    ","
)


def generate_synthetic_examples(
    count: int = 600, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts annotated with name, number and address spans."""
    rng = random.Random(seed)
    return [_parse_markup(_generate_marked_up_text(rng)) for _ in range(count)]


def _generate_word(rng: random.Random, n_syllables: int) -> str:
    endings = ("a", "e", "i", "o", "un", "ar")
    return "".join(
        rng.choice("bdfgklmprstvz") + rng.choice(endings) for _ in range(n_syllables)
    )


def _generate_template_values(rng: random.Random) -> dict[str, str]:
    """Generate template placeholder values for one person, in lowercase, capitalised and uppercase variants."""
    values = {name: rng.choice(words) for name, words in CUES.items()}
    values |= {
        name: _generate_word(rng, rng.randint(2, 4))
        for name in ("last", "place", "word")
    }
    values["first"] = rng.choice((values["given"], _generate_word(rng, 2)))
    values |= {
        convert_case(name): convert_case(value)
        for name, value in values.items()
        for convert_case in (str.capitalize, str.upper)
    }
    digits = re.sub("#", lambda _: str(rng.randrange(10)), rng.choice(_NUMBER_FORMATS))
    return values | {
        "digits": digits,
        "house": str(rng.randint(1, 3000)),
        "small": str(rng.randint(1, 99)),
    }


def _generate_marked_up_text(rng: random.Random) -> str:
    phrases = []
    for kind in rng.choices(("name", "name", "number", "address"), k=rng.randint(0, 2)):
        values = _generate_template_values(rng)
        mention_templates = [
            rng.choice(_FIRST_MENTION_TEMPLATES[kind]),
            *rng.choices(_LATER_MENTION_TEMPLATES[kind], k=rng.randint(0, 3)),
        ]
        phrases += [template.format(**values) for template in mention_templates]
    for negative_template in rng.choices(_HARD_NEGATIVE_TEMPLATES, k=2):
        phrases += [
            negative_template.format(**_generate_template_values(rng))
        ] * rng.choice((1, 1, 2, 3))
    rng.shuffle(phrases)
    vocabulary = [_generate_word(rng, rng.randint(1, 4)) for _ in range(20)] + CUES[
        "filler"
    ]
    sentences = []
    for phrase in phrases:
        prefix, suffix = (
            " ".join(rng.choices(vocabulary, k=rng.randint(0, 4))) for _ in range(2)
        )
        sentences.append(
            f"{prefix.capitalize()} {phrase} {suffix}".strip()
            + rng.choice((". ", ". ", ".\n", ", "))
        )
    return "".join([*sentences, *_generate_noise(rng)])


def _generate_noise(rng: random.Random) -> list[str]:
    """Generate menu- or table-like noise: tokens of varied shapes, some repeated, with varied separators."""
    tokens = [
        template.format(**_generate_template_values(rng))
        for template in rng.choices(_NOISE_TEMPLATES, k=5)
    ]
    return [token + rng.choice(_SEPARATORS) for token in rng.choices(tokens, k=8)]


def _parse_markup(marked_up_text: str) -> tuple[str, list[Span]]:
    spans, n_markup_chars = [], 0
    for match in _MARKUP_PATTERN.finditer(marked_up_text):
        start = match.start() - n_markup_chars
        spans.append(Span(match[1], start, start + len(match[2])))
        n_markup_chars += len(match[0]) - len(match[2])
    return _MARKUP_PATTERN.sub(r"\2", marked_up_text), spans
