"""Find personal data in texts: plain formats, and weakly supervised additions.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
always reported.  Looser patterns propose further spans: written-out addresses,
national phone numbers, identity and bank account numbers, names.  Labelers vote
on every proposal: is its form valid (regex), does it hold a known word or code
(gazetteer), do the words before it announce it or speak against it (context).
Expectation-maximisation estimates from the votes alone how reliable each
labeler is on each kind of data and how likely each span is personal; a logistic
regression trained on that decides.  Votes are counted over all spans of the corpus, so the
estimates rest on a few hundred grouped rows at any size.

Only built-in Spark expressions and Spark's own model training are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.storage import cut_lineage

# Possessive quantifiers and looks behind keep the search linear in very long
# runs of letters or digits; they find the same matches as the plain patterns.
_MAIL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Without a match of these, which are quickly searched, there is none of the pattern.
NEEDED = {"email": "@", "phone": r"\+[0-9]", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"}
NEEDED_BY_PROPOSALS = {
    "email": r"[(\[]at[)\]]",
    "phone": "[0-9]{3}[ .-][0-9]{4}",
    "identity": "[0-9]-[0-9]{2}-[0-9]",
    "account": "[A-Z]{2}[0-9]{2}",
}
# Latin letters with and without accents.
_CAPITALISED = "[A-Z\u00c0-\u00d6\u00d8-\u00de][a-z\u00df-\u00f6\u00f8-\u00ff]++"
ACCENTS = "áàâäéèêëíïóôöúüñç", "aaaaeeeeiiooouunc"
# Looser proposals, by kind.
PROPOSALS = {
    "email": rf"(?<!{_MAIL}){_MAIL}++ ?[(\[]at[)\]](?: ?[A-Za-z0-9-]++ ?[(\[]dot[)\]])++ ?[A-Za-z]++",
    "phone": r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    "identity": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
    # The second word is looked at but not used up, as it may begin the name itself.
    "name": f"{_CAPITALISED}(?=( {_CAPITALISED})(?![A-Za-z0-9-]))",
}
KINDS = ("email", "ip", "card", "phone", "identity", "account", "name")
FIRST_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony "
    "Mark Paul Steven Andrew George Kevin Brian Edward Peter Mary Patricia Jennifer Linda Elizabeth "
    "Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Ashley Emily Anna Laura Julia "
    "Hans Klaus Wolfgang Stefan Sabine Monika Petra Pierre Jean Jacques Marie Claire Sophie Juan "
    "Carlos Jose Miguel Luis Carmen Maria Lucia Elena Ahmed Mohammed Fatima Wei Ming Priya Raj"
).split()
ACCOUNT_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
ANNOUNCES = (
    r"(?i)(e-?mail|mail|contact|phone|call|tel|fax|mobile|whatsapp|ssn|social security|iban|"
    r"account|card|visa|mastercard|name is|named|mr|mrs|ms|dr|ip|address|telefon|handy|konto|"
    r"adresse|courriel|correo|llamar|cuenta|nombre|nom)\W{0,3}(?:\w+\W{1,2}){0,2}$"
)
SPEAKS_AGAINST = (
    r"(?i)(isbn|issn|doi|version|order|invoice|figure|table|chapter|page|section|serial|part no|"
    r"price|total)\W{0,3}(?:\w+\W{1,2}){0,1}$"
)
CONTEXT_CHARS = 40
LABELERS = ("form", "gazetteer", "announced", "not_refuted")
EM_ROUNDS = 50
# Spans' worth of trust in the starting reliabilities, for corpora with few proposals.
PRIOR_SPANS = 20.0
RELIABILITY = {"form": (0.9, 0.6), "gazetteer": (0.8, 0.9), "announced": (0.6, 0.95), "not_refuted": (0.98, 0.2)}
PRIOR_PERSONAL = 0.2


def _matches(text: Column, pattern: str, kind: str, needed: str = "") -> Column:
    """``start``, ``kind`` (place in KINDS), ``end``, ``value`` and ``before`` of each match.

    A text without a match of ``needed`` is not searched.  Names may overlap.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    pairs = [gaps.alias("gap"), values.alias("value")]
    overlap = kind == "name"
    if overlap:
        pairs.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("rest"))

    def place(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        value = F.concat(pair["value"], pair["rest"]) if overlap else pair["value"]
        before = pair["gap"]
        if overlap:  # the words of one run of capitals share what announces them
            before = F.when(before == " ", F.concat(seen["before"], before)).otherwise(before)
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (start + F.length(value)).alias("end"),
            value.alias("value"),
            F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
        )
        passed = F.substring(F.concat(before, pair["value"]), -CONTEXT_CHARS, CONTEXT_CHARS)
        return F.struct(
            end.alias("at"),
            (passed if overlap else F.lit("")).alias("before"),
            F.concat(seen["spans"], F.array(span)).alias("spans"),
        )

    none = F.array().cast(f"array<{SPAN}>")
    state = lambda at, before, spans: F.struct(at.alias("at"), before.alias("before"), spans.alias("spans"))

    def place_slice(seen: Column, part: Column) -> Column:
        # One more array is added for the slice, not one for each of its matches.
        return F.aggregate(
            part,
            state(seen["at"], seen["before"], none),
            place,
            lambda p: state(p["at"], p["before"], F.concat(seen["spans"], F.array(p["spans"]))),
        )

    def sliced(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(SLICE))
        return F.transform(starts, lambda at: F.slice(whole, at, SLICE))

    # Through an array of one, so that the text is searched once and not for every slice.
    slices = F.transform(F.array(F.arrays_zip(*pairs)), sliced)[0]
    nothing = state(F.lit(0), F.lit(""), F.array().cast(f"array<array<{SPAN}>>"))
    found = F.flatten(F.aggregate(slices, nothing, place_slice, lambda seen: seen["spans"]))
    return F.when(text.rlike(needed), found).otherwise(none)


# Matches placed before their spans are added to the others; keeps long texts nearly linear.
SLICE = 100
SPAN = "struct<start:int,kind:int,end:int,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    places = F.sequence(F.lit(1), F.length(digits))

    def part(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, part), F.lit(0), lambda a, x: a + x) % 10 == 0


def _well_formed(kind: str, value: Column) -> Column:
    """Whether a match of one of PATTERNS is what it looks like."""
    digits = _digits(value)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _votes(span: Column, kind: str, formed: Column) -> list[Column]:
    """What each of LABELERS says about a proposal."""
    value, before = span["value"], span["before"]
    known = {
        "email": value.rlike(r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"),
        "ip": ~value.rlike(r"^(0|127|255)\."),
        "card": value.rlike("^[3-6]"),
        "phone": value.rlike(r"^(\+|\(?[2-9])"),
        "identity": ~value.rlike("^(000|666|9)"),
        "account": F.substring(value, 1, 2).isin(*ACCOUNT_COUNTRIES),
        "name": F.translate(F.substring_index(value, " ", 1), *ACCENTS).isin(*FIRST_NAMES),
    }[kind]
    return [formed, known, before.rlike(ANNOUNCES), ~before.rlike(SPEAKS_AGAINST)]


def _rated(spans: Column, kind: str, base: bool) -> Column:
    """Spans with their votes as bits and ``base``: reported whatever the votes say."""

    def rate(span: Column) -> Column:
        # The form of a looser proposal is its pattern.
        formed = _well_formed(kind, span["value"]) if base else F.lit(True)
        bits = [F.when(v, 1 << i).otherwise(0) for i, v in enumerate(_votes(span, kind, formed))]
        return F.struct(
            span["start"].alias("start"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
            sum(bits[1:], bits[0]).alias("votes"),
            (formed & F.lit(base)).alias("base"),
        )

    return F.transform(spans, rate)


def proposed_spans(text: Column) -> Column:
    """All matches of a text with their votes, by start and kind."""
    edge = r"(?<![A-Za-zÀ-ÿ0-9+-])(?:{})(?![A-Za-z0-9-])"
    found = [_rated(_matches(text, p, k, NEEDED.get(k, "")), k, True) for k, p in PATTERNS.items()]
    found += [_rated(_matches(text, edge.format(p), k, NEEDED_BY_PROPOSALS.get(k, "")), k, False) for k, p in PROPOSALS.items()]
    return F.array_sort(F.concat(*found))


class VoteModel(NamedTuple):
    """Share of personal spans, and each labeler's yes-rate on personal and on other spans."""

    share: float
    rates: Sequence[tuple[float, float]]

    def posterior(self, votes: int) -> float:
        odds = math.log(self.share / (1 - self.share))
        for i, (yes, wrong) in enumerate(self.rates):
            odds += math.log(yes / wrong) if votes >> i & 1 else math.log((1 - yes) / (1 - wrong))
        return 1 / (1 + math.exp(-odds))


def estimate_votes(counts: dict[int, int]) -> VoteModel:
    """Expectation-maximisation over how often each combination of votes occurs."""
    start = [(yes, 1 - no) for yes, no in (RELIABILITY[name] for name in LABELERS)]
    model = VoteModel(PRIOR_PERSONAL, start)
    total = sum(counts.values())
    for _ in range(EM_ROUNDS):
        personal = {v: n * model.posterior(v) for v, n in counts.items()}
        whole = sum(personal.values())
        rates = []
        for i, (yes, wrong) in enumerate(start):
            said = sum(p for v, p in personal.items() if v >> i & 1)
            wrongly = sum(counts[v] - p for v, p in personal.items() if v >> i & 1)
            rates.append(
                (
                    (said + PRIOR_SPANS * yes) / (whole + PRIOR_SPANS),
                    (wrongly + PRIOR_SPANS * wrong) / (total - whole + PRIOR_SPANS),
                )
            )
        share = (whole + PRIOR_SPANS * PRIOR_PERSONAL) / (total + PRIOR_SPANS)
        model = VoteModel(share, rates)
    return model


def _features(kind: int, votes: int) -> list[float]:
    """A span's kind, and each vote on that kind, as numbers for the span classifier."""
    said = [1.0, *(float(votes >> i & 1) for i in range(len(LABELERS)))]
    return [v if k == kind else 0.0 for k in range(len(KINDS)) for v in said]


def train_span_classifier(spans: DataFrame) -> dict[tuple[int, int], float]:
    """Probability that a span is personal by its ``kind`` and ``votes``.

    ``spans`` has one row per proposed span.  They are counted by kind and
    votes: at most 7 x 16 rows, whatever the corpus.
    """
    counts: dict[int, dict[int, int]] = {}
    for kind, votes, n in spans.groupBy("kind", "votes").count().collect():
        counts.setdefault(kind, {})[votes] = n
    if not counts:
        return {}
    sides = []
    for kind, found in counts.items():
        model = estimate_votes(found)
        for votes, n in found.items():
            chance, features = model.posterior(votes), Vectors.dense(_features(kind, votes))
            sides += [(1.0, n * chance, features), (0.0, n * (1 - chance), features)]
    train = spans.sparkSession.createDataFrame(sides, ["label", "weight", "features"])
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100).fit(train)
    chances = {}
    for kind, found in counts.items():
        for votes in found:
            odds = fitted.intercept + fitted.coefficients.dot(_features(kind, votes))
            chances[kind, votes] = 1 / (1 + math.exp(-odds))
    return chances


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_probability: float = 0.5
) -> DataFrame:
    """Per document its id and ``spans``: start, kind, end, ``base`` (well-formed by itself).

    Positions count characters from 0, the end exclusive; spans are sorted by
    start and kind.  An added span never overlaps a well-formed one.  A null
    text counts as empty.  Repeated rows stay repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    proposed = docs.select(F.col(id_col), proposed_spans(text).alias("spans"))
    proposed = cut_lineage(proposed, "proposed_spans")
    chances = train_span_classifier(proposed.select(F.inline("spans")))
    accepted = [k * 16 + v for (k, v), chance in chances.items() if chance >= min_probability]
    base = F.filter("spans", lambda s: s["base"])

    def added(span: Column) -> Column:
        free = ~F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        # A number that fails its own check stays out.
        sound = span["votes"] % 2 == 1
        return (span["kind"] * 16 + span["votes"]).isin(*accepted) & sound & free

    kept = F.filter("spans", lambda s: s["base"] | added(s)) if accepted else base
    return proposed.select(id_col, kept.alias("spans"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(parts, ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of well-formed finds, a digest of them, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == KINDS.index(kind)))
    return find_personal_data(docs).select(
        "doc_id",
        *[count(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
