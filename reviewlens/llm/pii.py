"""Personal data in texts, found by weak supervision.

Fixed shapes (mail and network addresses, card and phone numbers) are always
reported. Looser candidates are judged without labelled data: labelers look at
a candidate's shape, at lists of known words and at the words before it, and
each votes for, against or not at all. Expectation-maximisation over the counts
of all vote combinations estimates how reliable each labeler is; the resulting
probabilities train a logistic classifier, which decides about each candidate.
Everything that runs on the tables uses Spark's own functions; the driver sees
only counts per combination.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.spans import free_of, match_spans
from reviewlens.session import shared_dir

#: Fixed shapes in reporting order. \\G lets a match begin right after the last one.
_LOCAL = "[A-Za-z0-9._%+-]"
_BASE = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a valid match of each shape; spares other texts the full pattern.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}

_FIRST_NAMES = (
    "James|Mary|John|Patricia|Robert|Jennifer|Michael|Linda|David|Elizabeth|William|Barbara|Richard|Susan|Joseph|Jessica|"
    "Thomas|Sarah|Charles|Karen|Anna|Maria|Peter|Paul|Hans|Klaus|Sabine|Monika|Jean|Pierre|Marie|Sophie|Luis|Carmen|Juan|Ana|"
    "José|Carlos|Laura|Daniel|Emma|Julia|Martin|Andrea|Nicole|Alice|Jane|Anne"
)
_CAPITALISED = r"\p{Lu}\p{L}*(?:['’-]\p{Lu}\p{L}*)*"
#: A known first name and one or two capitalised words. Looking for a capital first spares most places the list.
_FULL_NAME = rf"(?<![\w\p{{L}}])(?=\p{{Lu}})(?:{_FIRST_NAMES})(?: {_CAPITALISED}){{1,2}}"

#: Looser candidates by kind.
_CANDIDATES = {
    "person": r"(?<![\w.])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora|[Nn]ame(?: is|:)|[Cc]ontact:?)\.? \p{Lu}\p{Ll}{1,20}(?: \p{Lu}\p{Ll}{1,20}){0,2}|"
    + _FULL_NAME,
    "id_number": r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?:(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?|(?: ?[A-Z0-9]{4}){2} ?[A-Z0-9]{3})(?!\w)",
    "local_phone": r"(?<![\w+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "birth_date": r"(?<![\w./-])(?:[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])(?![\w/-])",
    "street": r"(?<!\w)[0-9]{1,5} \p{Lu}\p{Ll}{1,20}(?: \p{Lu}\p{Ll}{1,20})? (?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd)(?!\w)",
}
#: What a text must hold for a candidate of each kind: one of some plain strings, or a pattern. A full name will do too.
_CANDIDATE_HINTS: dict[str, tuple[str, ...] | str] = {
    "person": ("Mr", "Ms", "Dr", "Prof", "Herr", "Frau", "Madame", "Monsieur", "Señor", "ame is ", "ame:", "ontact"),
    "id_number": "[0-9]{3}-[0-9]{2}-",
    "iban": "[A-Z]{2}[0-9]{2}",
    "local_phone": r"[0-9]{3}\)?[ .-][0-9]{3}[ .-]",
    "birth_date": "[0-9][./-][01]?[0-9][./-][0-9]",
    "street": r"[0-9] \p{Lu}",
}

_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE|SK"
#: Words before a candidate that speak for personal data, and against it.
_FOR = r"(?i)(?:name|contact|call|tel|phone|mobile|fax|ssn|social security|passport|iban|account|born|birth|dob|address|lives? (?:at|in)|resid)[^.\n]*$"
_AGAINST = r"(?i)(?:version|isbn|issn|order|invoice|part|model|figure|fig|table|page|serial|published|updated|released|since|until)[^.\n]*$"
_CONTEXT_CHARS = 40

LABELERS = ("shape", "gazetteer", "context", "contrast", "sentence")
_SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"
_CANDIDATE = "array<struct<start: int, end: int, kind: string, votes: array<int>>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right but one doubled, digits summed, divisible by ten."""
    reverse = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)
    ))
    return F.aggregate(reverse, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans_of(text: Column, rank: int, kind: str) -> Column:
    spans = F.filter(match_spans(text, F.lit(_BASE[kind])), lambda s: _valid(kind, s["value"]))
    found = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )
    return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast(_SPAN))


def _base_spans(text: Column) -> Column:
    """Fixed shapes as (start, rank, end, kind) in order; rank follows the reporting order."""
    return F.array_sort(F.concat(*[_spans_of(text, rank, kind) for rank, kind in enumerate(_BASE)]))


def _vote(yes: Column, no: Column | None = None) -> Column:
    return F.when(yes, 1).when(no if no is not None else F.lit(False), -1).otherwise(0)


def _votes(kind: str, value: Column, before: Column) -> Column:
    """One vote of each of LABELERS: 1 for personal data, -1 against, 0 for no opinion."""
    digits = _digits(value)
    shape = {
        "person": _vote(value.rlike(r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+$")),
        "id_number": _vote(~value.rlike("^(?:000|666|9)|-00-|-0000$"), value.rlike("^(?:000|666|9)|-00-|-0000$")),
        "iban": _vote(F.length(F.replace(value, F.lit(" "), F.lit(""))).between(15, 34)),
        "local_phone": _vote(value.rlike(r"^\(?[2-9]"), value.rlike(r"^\(?[01]")),
        "birth_date": _vote(value.rlike("19[2-9][0-9]|200[0-9]"), value.rlike("20[1-9][0-9]")),
        "street": _vote(value.rlike("(?:Street|Avenue|Road|Lane|Drive|Boulevard)$")),
    }[kind]
    known = _vote(value.rlike(rf"^(?:{_COUNTRIES})[0-9]") if kind == "iban" else value.rlike(rf"(?<!\w)(?:{_FIRST_NAMES})(?!\w)"))
    if kind in ("id_number", "local_phone", "birth_date"):
        known = _vote(F.lit(False), digits.rlike(r"^([0-9])\1+$|123456789|555"))
    return F.array(
        shape, known, _vote(before.rlike(_FOR)), _vote(F.lit(False), before.rlike(_AGAINST)),
        _vote(before.rlike(r"[:(]\s*$"), before.rlike(r"[0-9]\s*$")),
    )


def _candidates_of(text: Column, kind: str) -> Column:
    def judged(s: Column) -> Column:
        votes = _votes(kind, s["value"], s["left"])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), votes.alias("votes"))

    hint = _CANDIDATE_HINTS[kind]
    likely = text.rlike(hint) if isinstance(hint, str) else reduce(or_, [F.contains(text, F.lit(h)) for h in hint])
    if kind == "person":
        likely |= text.rlike(_FULL_NAME)
    found = F.transform(match_spans(text, F.lit(_CANDIDATES[kind]), context=_CONTEXT_CHARS), judged)
    return F.when(likely, found).otherwise(F.array().cast(_CANDIDATE))


def _candidates(text: Column) -> Column:
    return F.concat(*[_candidates_of(text, kind) for kind in _CANDIDATES])


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of personal data for each vote combination, by expectation-maximisation.

    Labelers vote independently given the truth; each has its own chances to
    vote for, against or not at all. They start as better than a coin, which
    settles which of the two classes is personal data. Counts are smoothed.
    """
    belief = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    for _ in range(rounds):
        logs = []
        for weight in (belief * counts, (1 - belief) * counts):
            log = np.full(len(votes), math.log((weight.sum() + 1) / (counts.sum() + 2)))
            for labeler in votes.T:
                chance = np.array([weight[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                log += np.log(chance / chance.sum())[labeler + 1]
            logs.append(log)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(new - belief).max() < 1e-9:
            break
        belief = new
    return belief


def _inputs(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    names = list(_CANDIDATES)
    return np.hstack([np.eye(len(names))[[names.index(k) for k in kinds]], votes == 1, votes == -1]).astype(float)


def train_classifier(kinds: np.ndarray, votes: np.ndarray, belief: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression on the estimated probabilities, by Newton's method."""
    x = _inputs(kinds, votes)
    weights = np.zeros(x.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - belief)) + 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _is_personal(candidate: Column, weights: np.ndarray) -> Column:
    n = len(_CANDIDATES)
    total = F.lit(0.0)
    for kind, w in zip(_CANDIDATES, weights[:n], strict=True):
        total += F.when(candidate["kind"] == kind, float(w)).otherwise(0.0)
    for i, (w_for, w_against) in enumerate(zip(weights[n : n + len(LABELERS)], weights[n + len(LABELERS) :], strict=True)):
        vote = candidate["votes"][i]
        total += F.when(vote == 1, float(w_for)).when(vote == -1, float(w_against)).otherwise(0.0)
    return total > 0


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, found`` for every row of ``docs`` (``doc_id``, ``text``).

    ``base`` holds the fixed shapes and ``found`` the candidates that the
    trained classifier accepts and no fixed shape overlaps, both as arrays of
    (start, rank, end, kind) in order; characters, end exclusive. Null and
    empty texts have none. Labelers' reliabilities come from all candidates of
    the table; without any, ``found`` is empty. Repeated rows come back as
    often as given; other columns are not read.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", _base_spans(F.col("text")).alias("base"), _candidates(F.col("text")).alias("maybe")).checkpoint()
    seen = (
        rows.select(F.explode("maybe").alias("c")).groupBy("c.kind", "c.votes").agg(F.count("*").alias("n")).orderBy("kind", "votes").collect()
    )  # at most 3 ** labelers combinations of each kind
    if seen:
        kinds, counts = np.array([r["kind"] for r in seen]), np.array([r["n"] for r in seen], dtype=float)
        votes = np.array([r["votes"] for r in seen])
        weights = train_classifier(kinds, votes, estimate(votes, counts), counts)
        accepted = F.filter("maybe", lambda c: _is_personal(c, weights))
    else:
        accepted = F.filter("maybe", lambda c: F.lit(False))
    found = F.transform(
        free_of(accepted, F.col("base")),
        lambda c: F.struct(c["start"].alias("start"), F.lit(len(_BASE)).alias("rank"), c["end"].alias("end"), c["kind"].alias("kind")),
    )
    return rows.select("doc_id", "base", F.array_sort(found).alias("found"))
