"""Generate synthetic sentences with labelled PII, for training when no annotated data is available.

All values are randomly generated. The examples also include hard negatives that resemble PII: order
numbers, amounts, versions, publication dates and numbers with an invalid check digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from ipaddress import IPv4Address, IPv6Address
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railstar.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PII_KINDS,
    iban_remainder,
    passes_luhn,
)

# Format placeholders: # is any digit, % is a digit from 2 to 9, and ^ is an uppercase letter.
PLACEHOLDERS = {"#": digits, "%": digits[2:], "^": ascii_uppercase}
PHONE_FORMATS = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "+1 (%##) %##-####",
    "+1-%##-%##-####",
)
PHONE_FORMATS += (
    "+%# ## #### ####",
    "+%# ### #######",
    "0% ## ## ## ##",
    "0%# #### ####",
)
CARD_FORMATS = (
    "4##############",
    "5### #### #### ###",
    "4###-####-####-###",
    "37## ###### ####",
)
CARD_FORMATS += (
    "4###########",
    "6###.####.####.###",
    "5##############",
    "4### #### #### ###",
)
IBAN_FORMATS = (
    "DE" + "#" * 18,
    "GB^^^^" + "#" * 14,
    "ES" + "#" * 20,
    "NL^^^^" + "#" * 10,
)

# Formats that count as PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "phone": ("%##%######", "%## %## ####", "%##-####", "0%## #######"),
    "national_id": ("1########", "4########", "5## ## ####"),
}
NON_PII_FORMATS = ("#.#.#", "#.##.####", "%##.###.###", "## ### ###", "####-####")
NON_PII_FORMATS += ("19##-20##", "1#########")
NON_PII_FORMATS += (
    "978-#-###-#####-#",
    "## ## ## ## ## ##",
    "### #### ## # ###",
    "##:##:##",
    "#########",
)
NON_PII_FORMATS += ("9%#.###.%##.#", "#.#.#.#.#.#", "#.######## ##.#####")
NON_PII_FORMATS += ("^^## #### #### #### ##", "#######")
NON_PII_FORMATS += (
    "lib@#.#.#",
    "## @ ##.##",
    "19## 19## 20## 20##",
    "std::vector",
    " :: ",
    "%##%######",
)

EXAMPLES_PER_TASK = 1000
EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 5000, *, first: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, using seeds from ``first`` on."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(Random(seed)) for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(examples, EXAMPLE_TYPE))

    seeds = spark.range(
        first, first + count, numPartitions=count // EXAMPLES_PER_TASK + 1
    )
    return seeds.mapInArrow(
        generate_batches,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice(PII_KINDS) if rng.random() < 0.55 else None
        has_keyword = kind == "birth_date" or rng.random() < 0.5
        if has_keyword:
            keyword = rng.choice(CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS)
            text += keyword + rng.choice(
                [" ", ": ", " is ", " number ", " no. ", " me on "]
            )
        value = (
            _generate_pii_value(rng, kind, has_keyword)
            if kind
            else _generate_non_pii_value(rng, has_keyword)
        )
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += (
            value
            + rng.choice([" ", " ", " ", ". ", ", ", ".\n"])
            + _generate_filler(rng)
        )
    return text, spans


def _generate_pii_value(rng: Random, kind: str, has_keyword: bool) -> str:
    if has_keyword and kind in AMBIGUOUS_FORMATS and rng.random() < 0.5:
        return _fill_placeholders(rng, AMBIGUOUS_FORMATS[kind])
    match kind:
        case "email":
            at, dot = rng.choice(
                [("@", "."), (" [at] ", " [dot] "), ("(at)", "."), (" @ ", ".")]
            )
            local_part = rng.choice([".", "_", "é", ""]).join(
                [_generate_word(rng), _generate_word(rng)]
            )
            local_part += _fill_placeholders(rng, ("", "", "##"))
            return f"{local_part}{at}{_generate_word(rng)}{dot}{rng.choice(['example', f'example{dot}org'])}"
        case "ip":
            sparse_bits = rng.getrandbits(32) << 96 | rng.getrandbits(
                rng.choice([4, 16, 48])
            )
            ipv6_address = IPv6Address(rng.choice([sparse_bits, rng.getrandbits(128)]))
            return str(rng.choice([IPv4Address(rng.getrandbits(32)), ipv6_address]))
        case "card":
            return _generate_card_number(rng, valid=True)
        case "phone":
            return _fill_placeholders(rng, PHONE_FORMATS)
        case "national_id":
            return f"{rng.randint(1, 899):03d}{_fill_placeholders(rng, ('-##-####',))}"
        case "iban":
            base = _fill_placeholders(rng, IBAN_FORMATS)
            iban = f"{base[:2]}{98 - iban_remainder(f'{base[:2]}00{base[2:]}'):02d}{base[2:]}"
            groups = (iban[i : i + 4] for i in range(0, len(iban), 4))
            return rng.choice(["", " "]).join(groups)
    return _generate_date(rng)


def _generate_non_pii_value(rng: Random, has_keyword: bool) -> str:
    choices = [
        _generate_date(rng),
        _generate_card_number(rng, valid=False),
        *(_fill_placeholders(rng, NON_PII_FORMATS) for _ in range(4)),
    ]
    ambiguous_values = [
        _fill_placeholders(rng, formats) for formats in AMBIGUOUS_FORMATS.values()
    ]
    return rng.choice(choices + ambiguous_values if has_keyword else choices)


def _generate_card_number(rng: Random, *, valid: bool) -> str:
    prefix = _fill_placeholders(rng, CARD_FORMATS)
    prefix_digits = "".join(filter(str.isdigit, prefix))
    return prefix + rng.choice(
        [digit for digit in digits if passes_luhn(prefix_digits + digit) == valid]
    )


def _generate_date(rng: Random) -> str:
    date_format = rng.choice(
        ["{0}-{1:02d}-{2:02d}", "{2:02d}.{1:02d}.{0}", "{1}/{2}/{0}"]
    )
    return date_format.format(
        rng.randint(1930, 2030), rng.randint(1, 12), rng.randint(1, 28)
    )


def _fill_placeholders(rng: Random, formats: tuple[str, ...]) -> str:
    return "".join(
        rng.choice(PLACEHOLDERS.get(char, char)) for char in rng.choice(formats)
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))


def _generate_filler(rng: Random) -> str:
    return "".join(
        f"{_generate_word(rng)} " for _ in range(rng.choice([0, 0, 1, 3, 6, 9]))
    )
