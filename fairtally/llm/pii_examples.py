"""Generate synthetic training data for the PII tagger, for corpora without annotations.

Each example mixes a few filler words with synthetic PII in standard and non-standard formats, and with hard
negatives that must not be tagged, such as dates, versions, order numbers and sentences containing "at" and "dot".
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fairtally.llm.word_shapes import CUE_WORDS

# Templates for each PII kind. 9 is a digit, N a digit from 2 to 9, Y a year, B a number up to 255, H up to four
# hexadecimal digits, W a word and T a top-level domain.
PII_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W.99@W9.W.T",
        "W_W9999@W-W.T",
        "W (at) W.T",
        "W(at)W(dot)T",
        "W [at] W [dot] T",
        "W.W[at]W.T",
        "W at W dot T",
        "W dot W at W dot T",
        "W @ W.T",
    ],
    "ip": ["B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B", "H:H:H:H:H:H:H:H", "2001:H::H:H"],
    "card": [
        "N999999999999999",
        "9999999999999999",
        "0999999999999999",
        "N999 9999 9999 9999",
        "N999-9999-9999-9999",
        "N999.9999.9999.9999",
        "3999 999999 99999",
        "399999999999999",
    ],
    "phone": [
        "+1 (999) 999-9999",
        "+N9 99 9999 9999",
        "+N9 9 99 99 99 99",
        "+N9999999999",
        "+1-N99-999-9999",
        "(N99) 999-9999",
        "N99-999-9999",
        "N99.999.9999",
        "N99 999 9999",
        "1-800-999-9999",
        "0N9 9999 9999",
        "0N 99 99 99 99",
        "0N99/9999999",
        "00N9 999 9999999",
        "0N999 999999",
    ],
}
# Formats that count as phone numbers only after a phone cue word.
BARE_PHONE_TEMPLATES = ["1N999999999", "N999999999", "0N99999999", "N99-9999"]
# Templates for non-PII values. X is a long hexadecimal string and D a determiner.
HARD_NEGATIVE_TEMPLATES = [
    "9",
    "99",
    "B",
    "N99",
    "Y",
    "N999",
    "N9999",
    "N9999999",
    "9.9",
    "9.99",
    "N9.99",
    "99%",
    "$N,999.99",
    "N.999.999",
    "N,999,999",
    "N 999 999",
    "Y-09-99",
    "99.99.Y",
    "9/99/Y",
    "99:99",
    "99:99:99",
    "Y-Y",
    "N9-N99",
    "(Y)",
    "[99]",
    "v9.9.9",
    "9.99.9",
    "version 9.9",
    "ISBN 978-9-99-999999-9",
    "9 9 99 999",
    "Y Y Y",
    "Y Y Y Y",
    "Y Y Y Y Y",
    "N99 999",
    "N99 N99 N99",
    "W99",
    "W-99",
    "W-W",
    "W.W",
    "W.T",
    "https://W.W.T/W/9999",
    "@W",
    "#W",
    "W@W",
    "W@W",
    "W@9.9.9",
    "W@v9",
    "W @ W",
    "B.9.N999.B",
    "B.0.9999.99",
    "99.9.N9999.999",
    'W = "X"',
    "X",
    "X",
    "H",
    "H H H",
    "HH-H-H-H-HHH",
    "at",
    "at W",
    "at 99",
    "at W.T",
    "dot",
    "D",
    "D W",
    "D dot W",
    "W at D dot W",
    "W at D W dot",
    "W at W dot W",
    "W at D dot T",
    "T",
    "+99",
    "9 + 9 = 99",
    "9 19 N9 N9 N9",
    "N9 N9 N9 N9",
    *BARE_PHONE_TEMPLATES,
]
# Formats that are not PII when they follow a reference-number cue word.
REFERENCE_NUMBER_TEMPLATES = [
    "N999999999",
    "N99999-99",
    "9999999999999999",
    "999999999999999",
    "N999-9999-9999-9999",
    "N99-999-9999",
]
# Top-level domains, word separators with their sampling weights, and separators between a cue word and its value.
DOMAINS = [*CUE_WORDS["domain"].split(), "co.uk"]
SEPARATOR_WEIGHTS = {
    " ": 30,
    ", ": 4,
    ". ": 4,
    ": ": 1,
    "; ": 1,
    " (": 1,
    ") ": 1,
    ' "': 1,
    '" ': 1,
}
CUE_SEPARATORS = [" ", " ", " ", ": ", ". ", " #", " W ", " W W "]

_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def generate_labelled_examples(
    spark: SparkSession, n_rows: int = 10_000, first_seed: int = 0
) -> DataFrame:
    """Generate ``n_rows`` examples for ``train_tagger``. Each depends only on its seed; use other seeds for a test set."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(_ExampleBuilder(seed).written() for seed in batch["id"].to_pylist())
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_TYPE)}
            )

    return spark.range(first_seed, first_seed + n_rows).mapInArrow(
        generate_batches, _SCHEMA
    )


class _ExampleBuilder:
    """Builds one example. Some examples are uppercased or have symbol noise added to mimic web text."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._shouted, self._strewn = self._chance(0.1), self._chance(0.2)

    def written(self) -> tuple[str, list[tuple[str, int, int]]]:
        text, spans = "", []
        for _ in range(self._random.randint(1, 8)):
            if self._chance(0.17):
                is_bare_phone = self._chance(0.12)
                kind = (
                    "phone"
                    if is_bare_phone
                    else self._random.choice(list(PII_TEMPLATES))
                )
                text += self._cue(kind) * (is_bare_phone or self._chance(0.2))
                value = self._spelled(
                    self._random.choice(
                        BARE_PHONE_TEMPLATES if is_bare_phone else PII_TEMPLATES[kind]
                    )
                )
                spans.append((kind, len(text), len(text) + len(value)))
                text += value
            elif self._chance(0.04):
                text += self._cue("reference") + self._spelled(
                    self._random.choice(REFERENCE_NUMBER_TEMPLATES)
                )
            elif self._chance(0.03):
                text += self._cue(self._random.choice(list(CUE_WORDS))) + self._spelled(
                    self._random.choice("WW9BY")
                )
            elif self._chance(0.3):
                text += self._spelled(self._random.choice(HARD_NEGATIVE_TEMPLATES))
            else:
                text += (
                    self._word().capitalize() if self._chance(0.25) else self._word()
                )
            text += self._gap()
        return text.upper() if self._shouted else text, spans

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _letters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _word(self) -> str:
        return self._letters(string.ascii_lowercase, 1, 9)

    def _cue_word(self, group: str) -> str:
        return self._random.choice(CUE_WORDS[group].split())

    def _cue(self, group: str) -> str:
        return self._cue_word(group) + self._spelled(
            self._random.choice(CUE_SEPARATORS)
        )

    def _gap(self) -> str:
        if self._strewn:
            return (
                " " * self._chance(0.2)
                + self._random.choice("!#$%&*|~?") * self._random.randint(1, 3)
                + " "
            )
        return self._random.choices(
            list(SEPARATOR_WEIGHTS), SEPARATOR_WEIGHTS.values()
        )[0]

    def _spelled(self, template: str) -> str:
        generators = {
            "9": lambda: self._letters(string.digits, 1, 1),
            "N": lambda: self._letters(string.digits[2:], 1, 1),
            "Y": lambda: str(self._random.randrange(1900, 2100)),
            "D": lambda: self._cue_word("determiner"),
            "B": lambda: str(self._random.randrange(256)),
            "H": lambda: self._letters(string.hexdigits[:16], 3, 4),
            "X": lambda: self._letters(string.hexdigits[:16], 16, 40),
            "W": self._word,
            "T": lambda: self._random.choice(DOMAINS),
        }
        return re.sub(
            r"ISBN|[9NYDBHXWT]",
            lambda match: (
                generators[match[0]]() if match[0] in generators else match[0]
            ),
            template,
        )
