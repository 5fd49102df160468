"""Synthetic sentences with labelled PII, used to train the default model.

Real labelled PII is rarely available and should not be shipped. All names, numbers and keys here
are randomly generated, and dates, prices, checksums and similar values serve as hard negatives.
"""

import random
import string
from collections.abc import Iterator

from fjordtally.llm.pii.features import WORD_CLASSES
from fjordtally.llm.pii.patterns import Span

# PII spans are delimited by < and >. Placeholders are filled in by ``_RandomFields``.
_ENTITY_TEMPLATES = {
    "email": (
        "<{user} [at] {word} [dot] {domain}>",
        "<{user}(at){word}(dot){domain}>",
        "<{user} at {word} dot {domain}>",
        "<{user} @ {word}.{domain}>",
        "<{user}@{word}.{domain}>",
    ),
    "ip": ("<{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}>", "<{d4}:{h4}::{h4}:{h4}>"),
    "phone": (
        "<({d3}) {d3}-{d4}>",
        "<{d3}-{d3}-{d4}>",
        "<{d3}.{d3}.{d4}>",
        "<+{d1} ({d3}) {d3}-{d4}>",
        "{calling}: <{d2} {d2} {d2} {d2}>",
        "{calling} <{d3} {d4} {d4}>",
        "{calling} <{d3}-{d4}>",
    ),
    "secret": (
        '{secret} = "<{key}>"',
        "{secret} = '<{key}>'",
        '{secret}: "<{key}>"',
        "{secret}=<{key}>",
        "{secret}: <{key}>",
        "{secret} is <{key}>",
        "{secret} <{key}>",
    ),
    "account": (
        "<{d3}-{d2}-{d4}>",
        "<{country}{d2} {d4} {d4} {d4} {d4} {d2}>",
        "<{country}{d2} {d4} {d4} {d3}>",
        "{account} <{country}{d4}{d4}{d4}{d4}{d4}>",
        "<{country}{d2}{WORD}{d4}{d4}{d4}{d2}>",
        "{account}: <{d3}{d3}{d3}>",
    ),
    "name": (
        "{title}. <{person}>",
        "{title} <{person}>",
        "my name is <{person}>",
        "Name: <{person}>",
        "Dear <{person}>",
        "Regards, <{person}>",
    ),
    "address": ("<{number} {Word} {street}>", "<{number} {Word} {Word} {street}>"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{d4}-{d2}-{d2}",
    "{d2}/{d2}/{d4}",
    "{d2}.{d2}.{d4}",
    "{number} {Word} {d4}",
    "{d2}:{d2}:{d2}",
    "{d4}-{d4}",
    "{d3}-{d3}",
    "({d4})",
    "{Word} {d1}.{d1}",
    "{WORD}-{WORD} {d1}.{d1}",
    "v{d1}.{d2}.{d1}",
    "{d3}.{d3}.{d3}.{d3}",
    "${d1},{d3}.{d2}",
    "{d3} {d3} {d3}",
    "{number} {number} {number} {number}",
    "{number}%",
    "{number}",
    "{number} ms",
    "{number} ms {Word}",
    "{d4}{d4}{d4}{d4} {Word}",
    "{word} {key} {Word}",
    "name {Word}",
    "{number} {Word} {Word}",
    "{number} {word} {street}",
    "{d4}{d4}{d4}{d4}",
    "{d4}{d4}{number}",
    "ISBN {d3}-{d1}-{d2}-{d3}{d3}-{d1}",
    "{word} {key}",
    '{word} = "{key}"',
    "{secret} {word}",
    "{secret} is {word}",
    "{secret}. {Word}",
    "name {word}",
    "name is {word}",
    "name. {Word}",
    "dear {word}",
    "at {word} dot {word}",
    "{word}{d1}.{domain}",
    "{calling} {number} {word}",
    "{account} {number}",
)
_SUFFIX_TEMPLATES = (
    " {word} {filler}",
    " {word}",
    ", {word}",
    ". {Word} {filler}",
    ".\n{Word}",
    "!!",
    ".",
)


class _RandomFields:
    """Mapping that generates a new random value on each template placeholder lookup."""

    def __init__(self, rng: random.Random):
        self._chance = rng

    def _letters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._chance.choices(
                alphabet, k=self._chance.randint(min_length, max_length)
            )
        )

    def fill(self, *templates: str) -> str:
        return self._chance.choice(templates).format_map(self)

    def __getitem__(self, name: str) -> str:
        match name:
            case "d1" | "d2" | "d3" | "d4":
                return self._letters(string.digits, int(name[1]), int(name[1]))
            case "number":
                return self._letters(string.digits, 1, 4)
            case "h4":
                return self._letters(string.hexdigits[:16], 2, 3) + self["d1"]
            case "key":
                alphabet = self.fill(
                    string.hexdigits[:16], string.ascii_letters + string.digits
                )
                return self._letters(alphabet, 5, 44) + "a" + self["d1"]
            case "word":
                return self._letters(string.ascii_lowercase, 3, 9)
            case "Word":
                return self["word"].capitalize()
            case "WORD":
                return self["word"].upper()
            case "country":
                return self.fill("DE", "NO", "GB", "FR", "ES", "BE")
            case "user":
                return self.fill("{word}", "{word}.{word}", "{word}{d2}", "{word}.{d2}")
            case "person":
                return self.fill(
                    "{Word}", "{Word} {Word}", "{Word} {Word}", "{Word} {Word}-{Word}"
                )
            case "filler":
                return self.fill(
                    *["{word}"] * 9, "{Word}", "{word},", "{word}.", "at", "is", "|"
                )
        return self._chance.choice(WORD_CLASSES[name])


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts and their spans, each with one or two PII entities or hard negatives."""
    rng = random.Random(seed)
    fields = _RandomFields(rng)
    templates = [
        (kind, template)
        for kind, variants in _ENTITY_TEMPLATES.items()
        for template in variants
    ] * 2
    templates += [(None, template) for template in _HARD_NEGATIVE_TEMPLATES]
    for _ in range(count):
        text, spans = "", []
        for kind, template in rng.choices(templates, k=rng.randint(1, 2)):
            prefix = rng.choice("    \n") * bool(text) + "{filler} " * rng.randint(0, 3)
            fragment = fields.fill(prefix + template + rng.choice(_SUFFIX_TEMPLATES))
            if kind not in ("name", "address") and rng.random() < 0.1:
                fragment = fragment.upper()
            if kind:
                spans.append(
                    Span(
                        kind,
                        len(text) + fragment.index("<"),
                        len(text) + fragment.index(">") - 1,
                    )
                )
            text += fragment.replace("<", "").replace(">", "")
        yield text, spans
