"""Find and redact personal data with DataFrame functions alone.

Four kinds have exact formats: email, ip, card and phone.  A fifth, secret,
has none: access tokens and keys look much like long words or numbers.  For
these, three labelers vote on every long unbroken string: its pattern, a list
of credential words before it, and its context.  Expectation-maximisation
over the counts of vote combinations estimates how far each labeler can be
trusted, and the resulting beliefs train a small logistic span classifier,
which is compiled into a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.text_columns import let, whole

# A match may start at the start of a run of its first characters or right
# after the match before; other starts inside the run end alike.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "pwd", "key", "credential", "auth", "bearer")

SPANS = "array<struct<start:bigint,end:bigint>>"
BLOCK = 512
EM_ROUNDS = 50
FIT_ROUNDS = 300


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_parts_fit(value: Column) -> Column:
    def fits(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+(?=.)", "")
        return F.when(F.length(number) > 3, F.lit(False)).otherwise(number.cast("int") <= 255)

    return F.forall(F.split(value, r"\."), fits)


@dataclass(frozen=True)
class Kind:
    """``may_hold`` is a quick test of a text, ``accepts`` the full test of a match."""

    name: str
    pattern: str
    may_hold: Callable[[Column], Column]
    accepts: Callable[[Column, Column], Column]  # from the text before a match, and the match


BASE_KINDS = (
    Kind("email", EMAIL, lambda t: F.contains(t, F.lit("@")), lambda before, value: F.lit(True)),
    Kind("ip", IP, lambda t: t.rlike(r"[0-9]\.[0-9]"), lambda before, value: _ip_parts_fit(value)),
    Kind(
        "card",
        CARD,
        lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"),
        lambda before, value: F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value)),
    ),
    Kind(
        "phone",
        PHONE,
        lambda t: F.contains(t, F.lit("+")),
        lambda before, value: F.length(_digits(value)).between(8, 15),
    ),
)


def _pieces(text: Column, kind: Kind) -> Column:
    """The text cut at every match: (before, value, hit); the last piece has no value."""
    values = F.concat(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.array(F.lit(None).cast("string"))
    )
    return F.zip_with(
        F.split(text, kind.pattern),
        values,
        lambda before, value: F.struct(
            before.alias("before"),
            value.alias("value"),
            F.coalesce(F.when(value.isNotNull(), kind.accepts(before, value)), F.lit(False)).alias("hit"),
        ),
    )


def find_spans(text: Column, kind: Kind) -> Column:
    """Accepted matches as (start, end) in code points, end exclusive.

    Positions add up over the pieces in blocks, so a text with very many
    matches does not copy its growing result for each of them.
    """

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(SPANS)
        return F.struct(
            end.cast("bigint").alias("at"),
            F.when(piece["hit"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    def begin(at: Column) -> Column:
        return F.struct(at.cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add_block(pieces: Column) -> Callable[[Column, Column], Column]:
        def merge(state: Column, block: Column) -> Column:
            own = F.aggregate(F.slice(pieces, block * BLOCK + 1, F.lit(BLOCK)), begin(state["at"]), add)
            return let(
                own,
                lambda o: F.struct(o["at"].alias("at"), F.concat(state["spans"], o["spans"]).alias("spans")),
            )

        return merge

    def located(pieces: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int"))
        return F.aggregate(blocks, begin(F.lit(0)), add_block(pieces), lambda s: s["spans"])

    return F.when(kind.may_hold(text), let(_pieces(text, kind), located)).otherwise(F.array().cast(SPANS))


def replace_kind(text: Column, kind: Kind, mark: str) -> Column:
    """``text`` with every accepted match of one kind replaced by ``mark``."""
    return F.when(
        kind.may_hold(text),
        F.array_join(
            F.transform(
                _pieces(text, kind),
                lambda p: F.concat(
                    p["before"], F.when(p["hit"], mark).otherwise(F.coalesce(p["value"], F.lit("")))
                ),
            ),
            "",
        ),
    ).otherwise(text)


def _marked_spans(text: Column, kinds: Sequence[Kind]) -> Column:
    """Spans of all kinds by start, as (start, end, mark); spans that overlap become one.

    It is marked as the longer of them.
    """

    def of(kind: Kind) -> Column:
        mark = F.lit(f"<{kind.name.upper()}>").alias("mark")
        return F.transform(find_spans(text, kind), lambda s: F.struct(s["start"], s["end"], mark))

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.when(last["end"] - last["start"] >= span["end"] - span["start"], last["mark"]).otherwise(span["mark"])
        both = F.struct(last["start"], F.greatest(last["end"], span["end"]).alias("end"), longer.alias("mark"))
        return F.when(last["end"] > span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(
            F.concat(done, F.array(span))
        )

    def merged(spans: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(spans) - 1)
        overlap = F.exists(places, lambda i: F.get(spans, i)["start"] < F.get(spans, i - 1)["end"])
        others = F.slice(spans, 2, F.greatest(F.size(spans) - 1, F.lit(0)))
        return F.when(
            (F.size(spans) > 1) & F.when(F.size(spans) > 1, overlap), F.aggregate(others, F.slice(spans, 1, 1), join)
        ).otherwise(spans)

    return let(F.sort_array(F.concat(*map(of, kinds))), merged)


def redact(text: Column, kinds: Sequence[Kind]) -> Column:
    """``text`` with every span of ``kinds`` replaced by its kind's name in angle brackets.

    All spans are found in the text as it stands, so none hides part of
    another.  The text is cut in blocks of spans: finding a place in a long
    text means counting its characters.
    """

    def end_before(spans: Column, i: Column) -> Column:
        return F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))

    def between(whole_text: Column, start: Column, end: Column) -> Column:
        return F.substring(whole_text, (start + 1).cast("int"), (end - start).cast("int"))

    def cut_block(spans: Column, block: Column) -> Column:
        first, behind = block * BLOCK, F.least(block * BLOCK + BLOCK, F.size(spans))
        begin = end_before(spans, first)
        return let(
            between(text, begin, end_before(spans, behind)),
            lambda part: F.array_join(
                F.transform(
                    F.sequence(first, behind - 1),
                    lambda i: F.concat(
                        between(part, end_before(spans, i) - begin, F.get(spans, i)["start"] - begin), F.get(spans, i)["mark"]
                    ),
                ),
                "",
            ),
        )

    def cut(spans: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int"))
        rest = between(text, end_before(spans, F.size(spans)), F.length(text).cast("long"))
        return F.when(
            F.size(spans) > 0, F.concat(F.array_join(F.transform(blocks, lambda b: cut_block(spans, b)), ""), rest)
        ).otherwise(text)

    return let(_marked_spans(text, kinds), cut)


def _votes(before: Column, value: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 for a secret, -1 against, 0 without an opinion."""
    near = F.lower(F.right(before, F.lit(32)))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return {
        "pattern": F.when(mixed & (F.length(value) >= 20), 1).when(mixed, 0).otherwise(-1),
        "gazetteer": F.when(near.rlike("(?:" + "|".join(CREDENTIAL_WORDS) + r")[^\n]{0,12}$"), 1).otherwise(0),
        "context": F.when(near.rlike(r"[=:]\s*[\"'`]?$"), 1).when(near.rlike(r"[\p{L},.]\s+$"), -1).otherwise(0),
    }


def _features(before: Column, value: Column) -> dict[str, Column]:
    """What the span classifier sees: the votes split by sign, and the span's own shape."""
    signs = {
        f"{name}_{'for' if sign > 0 else 'against'}": (vote == sign)
        for name, vote in _votes(before, value).items()
        for sign in (1, -1)
    }
    return signs | {"long": F.length(value) >= 32, "hexadecimal": value.rlike("^[0-9a-fA-F]+$")}


def estimate_beliefs(patterns: Sequence[tuple[tuple[int, ...], float]], rounds: int = EM_ROUNDS) -> list[float]:
    """Probability of the positive class for each (votes, count) pattern.

    Every labeler has its own distribution of votes per class; both classes'
    distributions and the class share are re-estimated in turn with the
    beliefs, which start from the sum of the votes.
    """
    beliefs = [1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        share = [1.0, 1.0]
        seen = [[{v: 1.0 for v in (-1, 0, 1)} for _ in patterns[0][0]] for _ in (0, 1)]
        for (votes, count), belief in zip(patterns, beliefs):
            for label, part in ((1, belief), (0, 1 - belief)):
                share[label] += count * part
                for labeler, vote in enumerate(votes):
                    seen[label][labeler][vote] += count * part

        def log_weight(label: int, votes: tuple[int, ...]) -> float:
            own = seen[label]
            return math.log(share[label]) + sum(
                math.log(own[i][v] / sum(own[i].values())) for i, v in enumerate(votes)
            )

        beliefs = [
            1 / (1 + math.exp(min(500, log_weight(0, votes) - log_weight(1, votes)))) for votes, _ in patterns
        ]
    return beliefs


def fit_logistic(rows: Sequence[tuple[Sequence[int], float, float]], rounds: int = FIT_ROUNDS) -> list[float]:
    """Weights, intercept last, for (features, belief, count) rows; lightly regularised."""
    total = sum(count for *_, count in rows)
    weights = [0.0] * (len(rows[0][0]) + 1)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for features, belief, count in rows:
            inputs = [*features, 1]
            guess = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, inputs))))
            for i, x in enumerate(inputs):
                slope[i] += (guess - belief) * x * count / total
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def learn_secrets(docs: DataFrame) -> Kind | None:
    """The span classifier for secrets, trained on every long string in ``docs``.

    The driver sees one row per combination of votes and features, of which
    there are at most a few hundred.  None if ``docs`` has no long string.
    """
    text = F.col("text")
    candidates = (
        docs.select(whole(F.col("text")).alias("text"))
        .where(text.rlike(LONG_STRING))
        .select(F.explode(_pieces(text, _long_strings())).alias("p"))
        .where("p.value is not null")
    )
    before, value = F.col("p.before"), F.col("p.value")
    votes, features = _votes(before, value), _features(before, value)
    counts = (
        candidates.select(
            F.array(*votes.values()).alias("votes"),
            F.array(*[f.cast("int") for f in features.values()]).alias("features"),
        )
        .groupBy("votes", "features")
        .count()
        .orderBy("votes", "features")
        .collect()
    )
    if not counts:
        return None
    beliefs = estimate_beliefs([(tuple(r["votes"]), r["count"]) for r in counts])
    *weights, intercept = fit_logistic([(r["features"], b, r["count"]) for r, b in zip(counts, beliefs)])

    def accepts(before: Column, value: Column) -> Column:
        score = F.lit(intercept)
        for weight, feature in zip(weights, _features(before, value).values()):
            score = score + weight * feature.cast("double")
        return score > 0

    return Kind("secret", LONG_STRING, lambda t: t.rlike(LONG_STRING), accepts)


def _long_strings() -> Kind:
    return Kind("long", LONG_STRING, lambda t: F.lit(True), lambda before, value: F.lit(True))


def _written(kinds: Sequence[Kind]) -> Column:
    """All spans as kind:start:end, by kind and then start, joined by commas."""

    def of(kind: Kind) -> Column:
        return F.transform(
            kind.name,
            lambda s: F.concat_ws(":", F.lit(kind.name), s["start"].cast("string"), s["end"].cast("string")),
        )

    return F.array_join(F.concat(*map(of, kinds)), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document.

    Columns: doc_id, an array of (start, end) per kind (email, ip, card,
    phone, secret), and ``base_spans`` and ``spans``, which write the first
    four kinds and all kinds as text.  Null and empty texts have no spans,
    repeated rows get equal ones, an empty table gives an empty result, and
    columns other than doc_id and text are ignored.
    """
    secrets = learn_secrets(docs)
    kinds = (*BASE_KINDS, *([secrets] if secrets else []))
    found = docs.select("doc_id", whole(F.col("text")).alias("text")).select(
        "doc_id", *[find_spans(F.col("text"), k).alias(k.name) for k in kinds]
    )
    if not secrets:
        found = found.withColumn("secret", F.array().cast(SPANS))
    return found.select("*", _written(BASE_KINDS).alias("base_spans"), _written(kinds).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the kind, such as <EMAIL>.

    All rows and columns stay; null texts stay null.
    """
    secrets = learn_secrets(docs)
    kinds = (*BASE_KINDS, *([secrets] if secrets else []))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redact(F.col("text"), kinds)))
