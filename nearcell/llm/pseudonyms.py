"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each format parses a value into a tuple of mixed-radix symbols. A keyed Feistel network permutes the space of these
tuples, and the result is written back in the original layout. Dates remain valid, card numbers keep their checksum,
distinct values never collide, and equal values get the same pseudonym in every document, with no lookup table or
shuffle. Anyone with the key can restore the values. The key is part of the query plan, so protect Spark's logs.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.llm.columns import let, replace_matches, updated_text_columns, total

FEISTEL_ROUNDS = 10

# Each character of an email's local part is mapped within its own alphabet. Other characters are left unchanged.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
)

# The years 1900 to 2099 span exactly 17 * 4297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# IBAN length by country code.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

# Maps (symbols, radices, tweak) to new symbols. The tweak is a string that selects the permutation.
Permutation = Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex pattern and rewrite function. `rewrite` returns null for invalid values."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


def _with_boundaries(pattern: str, separator: str = "") -> str:
    """Prevent `pattern` from matching inside a word or a longer run of delimited numbers. A time suffix is allowed."""
    lookbehind, lookahead = (
        (rf"(?<!\d[{separator}])", rf"(?![{separator}]\d)") if separator else ("", "")
    )
    return rf"(?=[0-9+(])(?<![A-Za-z0-9]){lookbehind}(?:{pattern})(?!(?!T\d\d:)[A-Za-z0-9]){lookahead}"


def _extract_integers(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _rewrite_email(value: Column, permute: Permutation) -> Column:
    """Permute the local part, using the unchanged domain as the tweak. The permutation is case-insensitive."""
    domain = F.substring_index(value, "@", -1)
    local_chars = F.split(F.substring_index(value, "@", 1), "")

    def find_alphabet(char: Column) -> Column:
        return F.coalesce(
            F.get(
                F.filter(
                    F.lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(char)
                ),
                0,
            ),
            char,
        )

    def rewrite_local_part(alphabets: Column) -> Column:
        symbols = F.zip_with(
            local_chars,
            alphabets,
            lambda char, alphabet: F.position(char, alphabet) - 1,
        )
        permuted = permute(
            symbols,
            F.transform(alphabets, lambda alphabet: F.length(alphabet)),
            F.lower(domain),
        )
        return F.array_join(
            F.zip_with(
                alphabets,
                permuted,
                lambda alphabet, symbol: F.substring(alphabet, symbol + 1, 1),
            ),
            "",
        )

    return F.concat(
        let(F.transform(local_chars, find_alphabet), rewrite_local_part),
        F.lit("@"),
        domain,
    )


def _rewrite_ip_address(value: Column, permute: Permutation) -> Column:
    return replace_matches(
        value,
        r"\d+",
        permute(_extract_integers(value, r"\d+"), F.lit([256] * 4), F.lit("")),
    )


def _rewrite_social_security(value: Column, permute: Permutation) -> Column:
    """Permute an SSN within the valid ranges: area 001-899 excluding 666, group 01-99 and serial 0001-9999."""
    area, group, serial = (_extract_integers(value, r"\d+")[i] - 1 for i in range(3))
    symbols = F.array(area - (area > 665).cast("int"), group, serial)
    return let(
        permute(symbols, F.lit([898, 99, 9999]), F.lit("")),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )


def _rewrite_phone(value: Column, permute: Permutation) -> Column:
    """Permute only the last ten digits, so a number maps consistently with or without its country code."""

    def rewrite_digits(digits: Column) -> Column:
        prefix_length = F.greatest(F.size(digits) - 10, F.lit(0))
        return F.concat(
            F.slice(digits, 1, prefix_length),
            permute(
                F.slice(digits, prefix_length + 1, 10), F.lit([10] * 10), F.lit("")
            ),
        )

    return replace_matches(
        value, r"\d", let(_extract_integers(value, r"\d"), rewrite_digits)
    )


def _rewrite_card(value: Column, permute: Permutation) -> Column:
    """Permute a card number, preserving its Luhn checksum.

    16-digit numbers are rewritten even if the checksum is invalid, since a mistyped card number is still sensitive.
    """

    def luhn_checksum(digits: Column) -> Column:
        def weight_digit(digit: Column, i: Column) -> Column:
            return F.when(i % 2 == 0, digit).otherwise(
                2 * digit - 9 * (digit > 4).cast("int")
            )

        return total(F.transform(F.reverse(digits), weight_digit)) % 10

    def rewrite_digits(digits: Column) -> Column:
        def with_check_digit(payload: Column) -> Column:
            return F.array_append(
                payload,
                F.pmod(
                    luhn_checksum(digits) - luhn_checksum(F.array_append(payload, 0)),
                    10,
                ).cast("int"),
            )

        permuted = permute(
            F.slice(digits, 1, F.size(digits) - 1), F.lit([10] * 18), F.lit("")
        )
        return F.when(
            (luhn_checksum(digits) == 0) | (F.size(digits) == 16),
            replace_matches(value, r"\d", let(permuted, with_check_digit)),
        )

    return let(_extract_integers(value, r"\d"), rewrite_digits)


def _rewrite_iban(value: Column, permute: Permutation) -> Column:
    """Permute the digits of an IBAN, leaving its letters unchanged.

    The new check digits preserve the mod-97 remainder, so the result is valid only if the input is.
    """

    def mod97_checksum(iban: Column) -> Column:
        def accumulate_remainder(acc: Column, number: Column) -> Column:
            return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

        chars = F.regexp_extract_all(
            F.regexp_replace(iban, "^(.{4})(.*)", "$2$1"), F.lit(r"\w"), 0
        )
        return F.aggregate(
            F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int")),
            F.lit(0),
            accumulate_remainder,
        )

    def rewrite_digits(payload: Column) -> Column:
        def format_iban(check_digits: Column) -> Column:
            return replace_matches(
                value,
                r"\d",
                F.concat(
                    F.array(F.floor(check_digits / 10).cast("int"), check_digits % 10),
                    payload,
                ),
            )

        return let(
            F.pmod(mod97_checksum(value) - mod97_checksum(format_iban(F.lit(2))), 97)
            + 2,
            format_iban,
        )

    digits = _extract_integers(F.substr(value, F.lit(5)), r"\d")
    return let(
        permute(
            digits, F.array_repeat(F.lit(10), F.length(value)), F.left(value, F.lit(2))
        ),
        rewrite_digits,
    )


def date_format(order: str, separator: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099, with the fields `y`, `m` and `d` in the given `order`.

    A date maps to the same pseudonymized date in every format.
    """
    high_radix, low_radix = _DAY_RADICES

    def rewrite_date(value: Column, permute: Permutation) -> Column:
        def render_date(symbols: Column) -> Column:
            fields = F.split(
                F.date_add(F.lit(_MIN_DATE), symbols[0] * low_radix + symbols[1]).cast(
                    "string"
                ),
                "-",
            )
            return F.concat_ws(
                separator, *(fields["ymd".index(field)] for field in order)
            )

        def permute_day(day_offset: Column) -> Column:
            permuted = permute(
                F.array(
                    F.floor(day_offset / low_radix).cast("int"), day_offset % low_radix
                ),
                F.lit([high_radix, low_radix]),
                F.lit(""),
            )
            return F.when(
                day_offset.between(0, high_radix * low_radix - 1),
                let(permuted, render_date),
            )

        iso_date = F.concat_ws(
            "-", *(F.split(value, r"\D")[order.index(field)] for field in "ymd")
        )
        return let(F.datediff(iso_date.try_cast("date"), F.lit(_MIN_DATE)), permute_day)

    pattern = f"[{separator}]".join(
        r"\d{4}" if field == "y" else r"\d\d" for field in order
    )
    return PiiFormat("date", _with_boundaries(pattern, separator), rewrite_date)


_LOCAL_PART_CHAR_PATTERN = r"[\p{L}\p{N}._%+-]"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IBAN_PATTERN = "|".join(
    rf"{code}\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for code, length in _IBAN_LENGTHS.items()
)

# If multiple formats match at the same position, the first one listed takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR_PATTERN}){_LOCAL_PART_CHAR_PATTERN}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)++",
        _rewrite_email,
    ),
    PiiFormat(
        "ip_address",
        _with_boundaries(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", "."),
        _rewrite_ip_address,
    ),
    date_format("ymd", "-"),
    date_format("ymd", "/"),
    date_format("dmy", "."),
    date_format("mdy", "/"),
    PiiFormat(
        "ssn",
        _with_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "-"),
        _rewrite_social_security,
    ),
    PiiFormat(
        "phone",
        _with_boundaries(r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
        _rewrite_phone,
    ),
    PiiFormat(
        "phone",
        _with_boundaries(r"\+\d(?:[ -]?\(?\d\)?){6,12}\d(?![.]\d)"),
        _rewrite_phone,
    ),
    PiiFormat(
        "card",
        _with_boundaries(r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
        _rewrite_card,
    ),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}(?!0[01]|99))(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        _rewrite_iban,
    ),
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    report: str | None = None,
    restore: bool = False,
) -> DataFrame:
    """Replace each valid match of `formats` in `text` with its pseudonym, or reverse the mapping if `restore` is set.

    Only `text` and `n_chars` are modified. If given, `report` names an output column listing the PII types of the
    replaced values, in order. Invalid matches, such as 30 February, are left unchanged. Every format must require a
    digit or an `@`.

    Rows are processed independently, so ids, ties and duplicate rows have no effect. Null and empty texts are returned
    unchanged with an empty report. Empty input produces empty output.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = "|".join(f"(?:{pii_format.pattern})" for pii_format in formats)

    def build_replacement(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            def permute(symbols: Column, radices: Column, tweak: Column) -> Column:
                return feistel_permute(
                    symbols,
                    radices,
                    F.concat(F.lit(f"{secret}|{pii_format.kind}|"), tweak),
                    restore,
                )

            rewritten = F.struct(
                F.lit(pii_format.kind).alias("kind"),
                pii_format.rewrite(value, permute).alias("new"),
            )
            return F.when(value.rlike(rf"\A(?:{pii_format.pattern})\z"), rewritten)

        return F.struct(
            value.alias("old"), F.coalesce(*map(try_format, formats)).alias("found")
        )

    def apply_replacements(replacements: Column) -> Column:
        new_values = F.transform(
            replacements, lambda value: F.coalesce(value["found"]["new"], value["old"])
        )
        kinds = F.filter(replacements["found"], lambda match: match["new"].isNotNull())[
            "kind"
        ]
        rewritten = F.when(
            F.size(replacements) > 0, replace_matches(text, pattern, new_values)
        ).otherwise(text)
        return F.struct(rewritten.alias("text"), kinds.alias("kinds"))

    text = F.col("text")
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    result = let(F.transform(matches, build_replacement), apply_replacements)
    rewritten_docs = documents.select(
        F.struct("*").alias("row"), F.inline(F.array(result))
    )
    columns = {
        name: F.col("row")[name] for name in documents.columns
    } | updated_text_columns(documents, text)
    if report:
        columns[report] = F.col("kinds")
    return rewritten_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def feistel_permute(
    symbols: Column, radices: Column, secret: Column, inverse: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to an array of integers, each less than its radix.

    The even and odd indices form the two halves. Each round shifts one half by offsets derived from a SHA-256 digest
    of the secret and the other half. This is a bijection for any radices, so no cycle walking is needed.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)

        def shift_half(digest: Column) -> Column:
            def shift_symbol(symbol: Column, i: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, i), radices[i]).cast("int")
                shifted = F.pmod(
                    symbol - offset if inverse else symbol + offset, radices[i]
                )
                return F.when(i % 2 == round_index % 2, shifted).otherwise(symbol)

            return F.transform(state, shift_symbol)

        return let(
            F.sha2(
                F.concat_ws(
                    "|",
                    secret,
                    round_index,
                    F.size(state),
                    fixed_half.cast("array<string>"),
                ),
                256,
            ),
            shift_half,
        )

    first_round, last_round = (
        (FEISTEL_ROUNDS - 1, 0) if inverse else (0, FEISTEL_ROUNDS - 1)
    )
    return F.aggregate(
        F.sequence(F.lit(first_round), F.lit(last_round)),
        symbols.cast("array<int>"),
        apply_round,
    )
