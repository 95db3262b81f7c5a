"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IP addresses, dates and
the names in e-mail addresses are replaced by others of the same format. Each
is a keyed permutation of its format's values (a Feistel network), so equal
values stay equal across documents, different ones stay different, and without
the key none can be traced back. Numbers are validated first: digits that can't
be a card number or a date stay as they are.

Everything is a DataFrame expression, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.quality import let

#: The last group never gives back, so hosts of any length are read in a loop.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
DATE = (
    r"(?<![\d-])\d{4}-\d\d?-\d\d?(?![\d-])|(?<![\d/])\d{4}/\d\d?/\d\d?(?![\d/])"
    r"|(?<![\d./-])\d\d?([./-])\d\d?\1\d{4}(?![\d-])"
)
#: What may stand between two digits of a phone number. A date after a number is not a part of it.
GAP = r"(?! \d{4}[/-]\d\d?[/-]\d| \d\d?[./-]\d\d?[./-]\d{4}(?!\d))\)?[ ./-]?\(?"
PHONE = "|".join((
    # With a country code, 8 to 15 digits in any groups; after +1, always ten.
    rf"\+1(?:{GAP}\d){{10}}(?!\d)",
    rf"(?:\+|(?<![\w.,+-])00(?=[1-9]\d{{0,2}}[ .(/-]))[1-9](?:{GAP}\d){{7,14}}(?!\d)",
    r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    # With an area code after a 0, 9 to 12 digits, but not groups of four as on a card.
    rf"(?<![\w.,+-])(?=\(?0\d{{1,4}}[ )/-])(?!\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d)\(?0[1-9](?:{GAP}\d){{7,10}}(?!\d)",
))
#: Digits of a phone number that stay: a country code that a sign sets off, and the 0 of an area code.
DIALLED = r"^(?:\+|00)\d{1,3}(?=[ .(/-])|^\(?0(?!\d\d(?:\) ?|[.-])\d{3}[.-]\d{4}$)"
SECURITY = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: All kinds, in order of preference where two start at the same place.
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, SECURITY, PHONE, CARD))

ROUNDS = 8
#: First day, days of the span, and two factors of that number.
DATE_SPANS = (("1901-01-01", 36525, 75, 487), ("2001-01-01", 36524, 92, 397))


def keyed(key: str, *parts: Column) -> Column:
    """Hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[part.cast("string") for part in parts]), 256)


def number(digits: Column, start: Column | int, length: int) -> Column:
    """A part of a string of hexadecimal digits as a number."""
    return F.conv(F.substring(digits, start, length), 16, 10).cast("long")


def permute_characters(key: str, kind: str, value: Column) -> Column:
    """Permute strings of ASCII letters and digits: each place keeps its class
    (digit, small or capital letter)."""

    def shift(half: Column, other: Column, step: Column) -> Column:
        def moved(character: Column, first: str, size: int, by: Column) -> Column:
            return F.char(ord(first) + (F.ascii(character) - ord(first) + by) % size)

        def one(stream: Column, character: Column, i: Column) -> Column:
            by = number(stream, i % 16 * 4 + 1, 4)
            return (
                F.when(character.between("0", "9"), moved(character, "0", 10, by))
                .when(character.between("a", "z"), moved(character, "a", 26, by))
                .when(character.between("A", "Z"), moved(character, "A", 26, by))
                .otherwise(character)
            )

        return let(
            keyed(key, F.lit(kind), step, other),
            lambda stream: F.array_join(F.transform(F.split(half, ""), lambda c, i: one(stream, c, i)), ""),
        )

    middle = F.floor(F.length(value) / 2).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b")),
        lambda state, step: F.struct(state["b"].alias("a"), shift(state["a"], state["b"], step).alias("b")),
        lambda state: F.concat(state["a"], state["b"]),
    )


def permute_number(key: str, kind: str, value: Column, high: int, low: int) -> Column:
    """Permute the numbers from 0 to ``high * low`` - 1."""

    def shift(part: Column, size: int, other: Column, step: Column, side: str) -> Column:
        return (part + number(keyed(key, F.lit(kind), F.lit(side), step, other), 1, 12)) % size

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS // 2)),
        F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b")),
        lambda state, step: let(
            shift(state["a"], high, state["b"], step, "a"),
            lambda a: F.struct(a.alias("a"), shift(state["b"], low, a, step, "b").alias("b")),
        ),
        lambda state: state["a"] * low + state["b"],
    )


def signs_removed(value: Column) -> Column:
    return F.regexp_replace(value, "[^A-Za-z0-9]", "")


def refill(shape: Column, characters: Column) -> Column:
    """``shape`` with its letters and digits replaced by ``characters``, in order."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(shape)),
            lambda i: let(
                F.substring(shape, i, F.lit(1)),
                lambda c: F.when(
                    c.rlike("[A-Za-z0-9]"),
                    F.substring(characters, F.length(signs_removed(F.substring(shape, F.lit(1), i))), F.lit(1)),
                ).otherwise(c),
            ),
        ),
        "",
    )


def check_sum(digits: Column, doubled_from_end: int) -> Column:
    """Sum of digits in which every second one, from the given place from the
    end (0: the last), counts as the digit sum of its double."""

    def part(digit: Column, i: Column) -> Column:
        d = digit.cast("int")
        return F.when(i % 2 == doubled_from_end, F.floor(2 * d / 10) + 2 * d % 10).otherwise(d).cast("int")

    parts = F.transform(F.split(F.reverse(digits), ""), part)
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d)


def pseudonym(key: str, found: Column) -> Column:
    """What replaces a match of ``PERSONAL``; the match itself if it is not valid."""

    def email(value: Column) -> Column:
        name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
        return F.concat(
            let(F.lower(name), lambda n: refill(n, permute_characters(key, "email", signs_removed(n)))), F.lit("@"), host
        )

    def address(value: Column) -> Column:
        parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
        whole = let(parts, lambda p: F.aggregate(p, F.lit(0).cast("long"), lambda total, part: total * 256 + part))
        changed = let(
            permute_number(key, "address", whole, 1 << 16, 1 << 16),
            lambda n: F.array_join(
                F.array(*[(F.shiftright(n, 8 * k) % 256).cast("string") for k in (3, 2, 1, 0)]), "."
            ),
        )
        return F.when(F.forall(parts, lambda part: part < 256), changed).otherwise(value)

    def date(value: Column) -> Column:
        """Day before month, or month before day where only that is a date. A
        date of the second kind becomes another one of it, with a day after the
        12th, so it never meets one of the first kind."""
        year_first = value.rlike(r"^\d{4}")

        def day_of(year: Column, month: Column, day: Column) -> Column:
            iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
            return F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date")

        def read(parts: Column) -> Column:
            a, b, c = (F.get(parts, k) for k in range(3))
            usual = F.when(year_first, day_of(a, b, c)).otherwise(day_of(c, b, a))
            return F.struct(usual.alias("usual"), F.when(~year_first, day_of(c, a, b)).alias("other"))

        def moved(day: Column, late: bool) -> Column:
            changed = F.when(F.lit(False), day)
            for first, days, high, low in DATE_SPANS:
                start = F.to_date(F.lit(first))
                since = F.datediff(day, start).cast("long")
                new = permute_number(key, first, since, high, low)
                if late:
                    new = F.aggregate(
                        F.sequence(F.lit(1), F.lit(64)), new,
                        lambda n, _: F.when(
                            F.dayofmonth(F.date_add(start, n.cast("int"))) > 12, n
                        ).otherwise(permute_number(key, first, n, high, low)),
                    )
                changed = changed.when((since >= 0) & (since < days), F.date_add(start, new.cast("int")))
            return changed

        def written(new: Column, month_first: bool) -> Column:
            sign = F.regexp_extract(value, "[./-]", 0)
            year = F.date_format(new, "yyyy")
            day, month = (
                F.when(F.length(value) == 10, F.date_format(new, 2 * part)).otherwise(F.date_format(new, part)) for part in "dM"
            )
            if month_first:
                return F.concat(month, sign, day, sign, year)
            return F.when(year_first, F.concat(year, sign, month, sign, day)).otherwise(F.concat(day, sign, month, sign, year))

        return let(
            read(F.split(value, "[./-]")),
            lambda days: F.coalesce(
                F.when(days["usual"].isNotNull(), let(moved(days["usual"], False), lambda new: written(new, False)))
                .otherwise(let(moved(days["other"], True), lambda new: written(new, True))),
                value,
            ),
        )

    def card(value: Column) -> Column:
        def changed(digits: Column) -> Column:
            payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
            return let(
                permute_characters(key, "card", payload),
                lambda new: refill(value, F.concat(new, ((10 - check_sum(new, 0) % 10) % 10).cast("string"))),
            )

        return let(
            signs_removed(value),
            lambda digits: F.when(check_sum(digits, 1) % 10 == 0, changed(digits)).otherwise(value),
        )

    def digits(kind: str, value: Column) -> Column:
        return refill(value, permute_characters(key, kind, signs_removed(value)))

    def phone(value: Column) -> Column:
        return let(
            F.regexp_extract(value, DIALLED, 0),
            lambda code: F.concat(code, digits("phone", F.substring(value, F.length(code) + 1, F.length(value)))),
        )

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    return (
        F.when(found.contains("@"), email(found))
        .when(whole(ADDRESS), address(found))
        .when(whole(DATE), date(found))
        .when(whole(SECURITY), digits("security", found))
        .when(whole(PHONE), phone(found))
        .otherwise(card(found))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace personal data in every text and add how many values changed.

    ``key`` is the secret that the pseudonyms depend on. A null text stays
    null and an empty one empty, with a count of 0. Repeated rows get the same
    pseudonyms. Other columns are kept; one already named ``count`` is replaced.
    """

    def replaced(value: Column) -> Column:
        def joined(gaps: Column, found: Column) -> Column:
            return let(
                F.transform(found, lambda match: pseudonym(key, match)),
                lambda new: F.struct(
                    F.array_join(
                        F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), ""
                    ).alias("text"),
                    F.size(F.filter(F.zip_with(new, found, lambda a, b: a != b), lambda changed: changed)).alias("n"),
                ),
            )

        return let(
            F.regexp_extract_all(value, F.lit(PERSONAL), F.lit(0)),
            lambda found: F.when(F.size(found) > 0, let(F.split(value, PERSONAL), lambda gaps: joined(gaps, found))),
        )

    kept = [name for name in docs.columns if name != count]
    return (
        docs.select(*kept, F.when(F.col(text).rlike("[0-9@]"), replaced(F.col(text))).alias("_new"))
        .withColumn(text, F.coalesce("_new.text", text))
        .withColumn(count, F.coalesce("_new.n", F.lit(0)))
        .drop("_new")
    )
