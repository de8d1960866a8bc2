"""Finding secrets in texts by known forms and by entropy.

Known forms are regular expressions.  Other secrets are found by how random they look: in every long run
of letters, digits and base-64 signs a window slides over the characters, and its Shannon entropy follows
from the counts of the one that enters and the one that leaves.  Windows whose entropy is high for their
character class form a span.  Runs that read like joined words need more entropy than others.  Numbers, UUIDs and
spans that hold nothing long besides a stand-in such as "example" are passed over.

Positions count code points from 0; ends are exclusive.  Everything is a column expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Form(NamedTuple):
    """A secret's pattern, and how long the part in ``group`` must be."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]+", 0, 20),
    Form("hex", r"[0-9a-f]{24,}", 0, 24),
)

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Character classes from narrow to wide, each with the entropy in bits from which a window looks random, and the same for
#: runs that read like words.  Of 1,883 long names of letters in source files 4.5% reach 4.0; of 19,770 paths and names joined by signs 0.8% reach 4.1.
CLASSES = (("entropy_hex", r"^[0-9A-Fa-f]+$", 3.0, 3.0), ("entropy_alnum", r"^[0-9A-Za-z]+$", 3.7, 4.0), ("entropy_base64", r"", 3.9, 4.1))
#: What joined words lack: digits among letters, and capitals in odd places.
MIXED = r"[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z][a-z][A-Z]|[a-z][A-Z]{2,3}[a-z]"
#: Runs that look random but are no secrets: numbers and UUIDs.
ALLOWED = r"^[^A-Za-z]*$|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
#: Stand-ins in documentation: the word alone, or with the letters and digits it is part of.
STAND_IN = r"(?i)(?<![A-Z0-9])(?:example|sample|placeholder)(?![A-Z0-9])|[A-Z0-9+/]*(?:example|sample|placeholder)[A-Z0-9+/]*"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _nothing(kind: str) -> Column:
    return F.array().cast(kind)


def _running(values: Column, combine) -> Column:
    """``combine`` of each value with all before it, in as many passes as the array's length has binary digits."""
    steps = F.array(*(F.lit(1 << k) for k in range(31)))
    return F.aggregate(steps, values, lambda done, step: F.when(step >= F.size(done), done).otherwise(F.transform(
        done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x))))


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches in order: start, end and the text of ``group``.

    The text between matches gives their places, as no function returns positions of all matches.
    """
    regex = F.lit(pattern)
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.filter(F.arrays_zip(
        between.alias("gap"), F.transform(F.regexp_extract_all(text, regex, 0), F.length).alias("size"),
        F.regexp_extract_all(text, regex, group).alias("value")), lambda m: m["size"].isNotNull())

    def place(matches: Column) -> Column:
        ends = _running(F.transform(matches, lambda m: m["gap"] + m["size"]), lambda x, before: x + before)
        return F.zip_with(matches, ends, lambda m, end: F.struct(
            (end - m["size"]).alias("start"), end.alias("end"), m["value"].alias("value")))

    return F.when(text.rlike(pattern), _let(found, place)).otherwise(_nothing("array<struct<start:int,end:int,value:string>>"))


def _random_part(value: Column, least: Column) -> Column:
    """First and last character (exclusive) of the windows with at least ``least`` bits; null if none.

    With n the count of each character, a window of w characters has log2(w) - sum(n log2 n) / w bits.
    """
    size = float(WINDOW)
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(chars: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            entering = F.get(chars, i)
            leaving = F.when(i >= WINDOW, F.get(chars, i - WINDOW))
            held = F.slice(chars, F.greatest(i - WINDOW, F.lit(0)) + 1, F.least(i, F.lit(WINDOW)))
            count = lambda window, c: F.size(window) - F.size(F.array_remove(window, c))
            gone = F.when(leaving.isNull(), 0.0).otherwise(weight(count(held, leaving) - 1) - weight(count(held, leaving)))
            n = count(held, entering) - F.when(leaving == entering, 1).otherwise(0)
            total = done["sum"] + gone + weight(n + 1) - weight(n)
            high = (i >= WINDOW - 1) & (F.log2(F.lit(size)) - total / size >= least)
            return F.struct(total.alias("sum"), F.when(high & done["first"].isNull(), i - WINDOW + 1).otherwise(done["first"]).alias("first"),
                            F.when(high, i + 1).otherwise(done["last"]).alias("last"))

        none = F.lit(None).cast("int")
        begin = F.struct(F.lit(0.0).alias("sum"), none.alias("first"), none.alias("last"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), begin, step, lambda done: F.when(
            done["first"].isNotNull(), F.struct(done["first"].alias("first"), done["last"].alias("last"))))

    return _let(F.split(value, ""), slide)


def _spans(kind: Column, order: Column, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), order.alias("order"), end.alias("end"), kind.alias("kind"))


def known_secrets(text: str) -> Column:
    """Spans of all known forms by start, then form: array of (start, order, end, kind)."""
    own = F.coalesce(F.col(text), F.lit(""))

    def of(order: int, form: Form) -> Column:
        long_enough = F.filter(match_spans(own, form.pattern, form.group), lambda m: F.length(m["value"]) >= form.least)
        return F.transform(long_enough, lambda m: _spans(F.lit(form.kind), F.lit(order), m["start"], m["end"]))

    return F.array_sort(F.concat(*(of(order, form) for order, form in enumerate(FORMS))))


def random_secrets(text: str) -> Column:
    """Spans that look random for their character class, in the same form."""
    own = F.coalesce(F.col(text), F.lit(""))
    candidates = F.filter(match_spans(own, CANDIDATE), lambda m: ~m["value"].rlike(ALLOWED))

    def judge(m: Column) -> Column:
        level, kind, order = F.lit(None).cast("double"), F.lit(None).cast("string"), F.lit(None).cast("int")
        for i, (name, pattern, bits, wordy) in reversed(list(enumerate(CLASSES))):
            fits = m["value"].rlike(pattern)
            level, kind, order = (F.when(fits, new).otherwise(old) for new, old in (
                (F.when(m["value"].rlike(MIXED), bits).otherwise(wordy), level), (F.lit(name), kind), (F.lit(len(FORMS) + i), order)))

        def span(part: Column) -> Column:
            besides = F.regexp_replace(F.substring(m["value"], part["first"] + 1, part["last"] - part["first"]), STAND_IN, " ")
            return F.when(part.isNotNull() & besides.rlike(f"[^ ]{{{WINDOW},}}"), _spans(
                kind, order, m["start"] + part["first"], m["start"] + part["last"]))

        # A run of n different characters has log2(n) bits at most.
        varied = lambda bits: F.log2(F.size(F.array_distinct(F.split(m["value"], ""))).cast("double")) >= bits
        return _let(level, lambda bits: F.when(varied(bits), _let(_random_part(m["value"], bits), span)))

    return F.when(own.rlike(CANDIDATE), F.filter(F.transform(candidates, judge), lambda s: s.isNotNull())).otherwise(
        _nothing("array<struct<start:int,order:int,end:int,kind:string>>"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans are replaced once."""
    own = F.coalesce(F.col(text), F.lit(""))

    def cut(chars: Column, found: Column, ends: Column) -> Column:
        part = lambda start, end: F.array_join(F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), "")
        before = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
        kept = F.transform(found, lambda s, i: F.when(
            s["start"] >= before(i), F.concat(part(before(i), s["start"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), part(F.element_at(ends, -1), F.size(chars)))

    whole = _let(F.split(own, ""), lambda chars: _let(F.array_sort(F.col(spans)), lambda found: _let(
        _running(F.transform(found, lambda s: s["end"]), F.greatest), lambda ends: cut(chars, found, ends))))
    return F.when(F.size(F.col(spans)) > 0, whole).otherwise(own)
