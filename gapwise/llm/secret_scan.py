"""Secret scans: strings that look like credentials, by known forms and by how random their characters are.

Everything runs as DataFrame operations on each row, without a shuffle. Known forms are regular expressions. Other candidates
are long runs of letters, digits and a few signs. A window slides over each, and its Shannon entropy is kept up to date from
the counts of the one character that enters and the one that leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Known forms: kind, expression, the shortest length that counts, and the group it is measured on.
KNOWN_FORMS = (
    (
        "assign",
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        1,
    ),
    ("access", r"AKIA[A-Z0-9]+", 18, 0),
    # A run shorter than sixteen can't hold a longer one, so those are passed over at once.
    ("hex", r"[0-9a-f]{16,}", 16, 0),
)

#: Character classes of candidates: an expression for the whole candidate, and the bits per character from which a window is random.
#: The smaller the alphabet, the fewer bits a random string has; about one in a hundred random strings of 20 characters has fewer than these.
CLASSES = (
    ("hex", r"^[0-9a-fA-F]+$", 2.9),
    ("lower", r"^[a-z0-9]+$", 3.4),
    ("upper", r"^[A-Z0-9]+=*$", 3.3),
    ("letters", r"^[A-Za-z]+$", 3.55),
    ("mixed", r"", 3.6),
)

#: A part of a path or name: words in one case or joined by capitals, with a short number at most, a number, or a few characters.
_PART = r"(?>(?:[A-Z]*[a-z]+(?:[A-Z][a-z]{2,})*[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+|[A-Za-z0-9]{1,3})(?=[+/=_-]|$))"

#: Harmless strings that look random: identifiers written with hyphens, dates and times, documentation keys,
#: and words, paths and web addresses, which have word-like parts alone.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"(?i)example",
    rf"^[+/=_-]*+(?:{_PART}(?:[+/=_-]++|$))++$",
)

_CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
SPAN = "array<struct<start:bigint,rank:int,`end`:bigint,kind:string,value:string>>"


def _matches(text: Column, form: str) -> Column:
    """All matches of an expression, as structs of start and end (code points, end exclusive) and the matched string."""
    values = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    between = F.split(text, form, -1)
    placed = F.aggregate(
        F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("before")),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,`end`:bigint,value:string>>").alias("found")),
        lambda done, next_: F.struct(
            (done["at"] + F.length(next_["before"]) + F.length(next_["value"])).alias("at"),
            F.concat(
                done["found"],
                F.array(
                    F.struct(
                        (done["at"] + F.length(next_["before"])).alias("start"),
                        (done["at"] + F.length(next_["before"]) + F.length(next_["value"])).alias("end"),
                        next_["value"].alias("value"),
                    )
                ),
            ).alias("found"),
        ),
    )
    return F.when(text.rlike(form), placed["found"]).otherwise(F.array())


def _form_spans(text: Column, rank: int) -> Column:
    """Spans of one known form whose measured group is long enough."""
    kind, form, shortest, group = KNOWN_FORMS[rank]
    found = F.filter(_matches(text, form), lambda m: F.length(F.regexp_extract(m["value"], form, group)) >= shortest)
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(rank), m["end"], F.lit(kind), m["value"])).cast(SPAN)


def _known_spans(text: Column) -> Column:
    """Spans of the known forms in order of start, then kind."""
    return F.array_sort(F.concat(*(_form_spans(text, rank) for rank in range(len(KNOWN_FORMS)))))


def _entropy(value: str, window: int) -> str:
    """SQL for the highest entropy, in bits per character, of any window of a string that is at least a window long.

    A character that occurs c times adds c * log2(c) to a window's sum; the entropy is log2(window) - sum / window.
    """

    def count(at: str, start: str) -> str:
        others = f"substring({value}, greatest(1, {start}), {window} - 1 + least(0, {start} - 1))"
        return f"(length({others}) - length(replace({others}, substring({value}, {at}, 1), '')))"

    def step(count: str) -> str:
        return f"(({count} + 1) * log2({count} + 1) - if({count} = 0, 0, {count} * log2({count})))"

    enters = step(count("p", f"p - {window} + 1"))
    leaves = f"if(p > {window}, {step(count(f'p - {window}', f'p - {window} + 1'))}, 0)"
    changes = f"transform(sequence(1, length({value})), p -> struct(p, {enters} - {leaves} AS change))"
    lowest = (
        f"aggregate({changes}, struct(0D AS total, 1e9D AS low), (z, c) -> struct(z.total + c.change AS total, "
        f"if(c.p >= {window}, least(z.low, z.total + c.change), z.low) AS low), z -> z.low)"
    )
    return f"log2({window}) - {lowest} / {window}"


def is_random(value: str, window: int = 20) -> str:
    """SQL for whether a string holds a window as random as its character class asks for, and isn't on the allow-list."""
    classes = " ".join(f"WHEN {value} RLIKE r'{form}' THEN {bits}" for _, form, bits in CLASSES)
    allowed = " OR ".join(f"{value} RLIKE r'{form}'" for form in ALLOWED)
    return f"if(length({value}) < {window} OR {allowed}, false, {_entropy(value, window)} >= CASE {classes} END)"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row (doc_id, spans) per document, by start, then kind: the known forms, then ``random``.

    A span holds start and end in code points (end exclusive), the kind's rank, the kind and the string. Known forms are
    all listed; a random string is listed where no known form overlaps it. The allow-list holds for random strings
    alone. Null and empty texts hold no span. Rows that repeat an id each get their row. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", _known_spans(text).alias("known"), _matches(text, _CANDIDATE).alias("candidates"))
    apart = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    rank = len(KNOWN_FORMS)
    judged = found.select("doc_id", "known", apart.alias("candidates")).select(
        "doc_id", "known", F.expr(f"filter(candidates, c -> {is_random('c.value')})").alias("random")
    )
    extra = F.transform("random", lambda m: F.struct(m["start"], F.lit(rank), m["end"], F.lit("random"), m["value"]))
    return judged.select("doc_id", F.array_sort(F.concat("known", extra.cast(SPAN))).alias("spans"))
