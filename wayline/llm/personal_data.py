"""Find personal data by weak supervision.

Patterns propose spans. Labelers, each of them unreliable, vote on every span: its
layout, check digits, a gazetteer, the words before it and its shape. How often
each labeler is right is not known, so expectation-maximisation estimates it from
how the labelers agree over all documents. The resulting beliefs train the final
classifier, a logistic model over features of the span. Spans of the four base
kinds are certain by definition and stay; of the others the classifier decides.
"""

from __future__ import annotations

import ipaddress
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = ("email", "ip", "card", "phone")
#: Kinds the classifier decides on: addresses with spelled-out signs, other numbers of seven digits or more,
#: international account numbers, IPv6 addresses, street addresses and names.
ADDED = ("spelled_email", "number", "account", "ipv6", "street", "name")
KINDS = BASE + ADDED

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only begin where a run of digits does, which keeps long runs linear
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(r"(?<![\w.-])[\w.-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})+", re.ASCII)
_SPOKEN = re.compile(r"(?<![\w.-])(?:[\w-]{1,64} dot ){0,3}[\w-]{1,64} at (?:[A-Za-z0-9-]{1,63} dot ){1,3}[A-Za-z]{2,10}(?!\w)", re.ASCII)
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_IPV6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
#: Street addresses as they are written in English, German, French and Spanish.
_STREET = re.compile(
    r"(?<!\w)(?:[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Square)"
    r"|[A-ZÄÖÜ][a-zäöüß]{1,30}(?:straße|strasse|weg|platz|allee|gasse) [0-9]{1,4}[a-z]?"
    r"|[0-9]{1,4},? (?:rue|avenue|boulevard|place|chemin) (?:de |du |des |la ){0,2}[A-ZÉ]\w{1,20}"
    r"|(?:Calle|Avenida|Plaza) (?:de |del |la ){0,2}[A-ZÁÉÍÓÚ]\w{1,20},? [0-9]{1,4})(?!\w)"
)
_NAME = re.compile(
    r"(?<![\w-])(?:(Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora)\.? )?"
    r"(([A-ZÀ-Þ][a-zß-ÿ]{1,20})(?:-[A-Z][a-z]{1,20})? [A-ZÀ-Þ][a-zß-ÿ]{1,20}(?:-[A-Z][a-z]{1,20})?)(?![\w-])"
)
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_DIGIT = re.compile("[0-9]")
#: Layouts of phone numbers and of a common national identity number.
_GROUPED = r"(?:1[ .-]\(?)?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
_LAYOUTS = re.compile(_GROUPED + "|0[0-9]( ?[0-9]{2}){4}")
#: The same within a run of numbers, clear of its neighbours; pairs must be regular there, as account numbers have other groups.
_IN_RUN = re.compile(rf"(?<![0-9])(?<![0-9][.-])(?:{_GROUPED}|0[0-9](?: [0-9]{{2}}){{4}}|0[0-9]{{9}})(?![.-]?[0-9])")
_ENDINGS = frozenset("com org net edu gov info io eu uk de fr es it ch at us".split())
#: First names common in English, German, French and Spanish.
_FIRST_NAMES = frozenset(
    """Alice Andrew Anna Anne Anthony Barbara Brian Charles Christopher Daniel David Deborah Donald Dorothy Edward Elizabeth Emily Emma
    George Helen James Jane Jennifer Jessica John Joseph Joshua Karen Kevin Laura Linda Lisa Margaret Mark Mary Matthew Michael Nancy
    Patricia Paul Peter Richard Robert Ryan Sandra Sarah Steven Susan Thomas William Andreas Birgit Claudia Dieter Felix Franz Hans Heike
    Ingrid Jürgen Katharina Klaus Lukas Maximilian Monika Petra Sabine Stefan Ursula Uwe Wolfgang Camille Céline Chloé Claire François
    Guillaume Hélène Isabelle Jacques Jean Julien Louis Marie Nathalie Nicolas Philippe Pierre Sophie Thierry Alejandro Ana Antonio Carlos
    Carmen Diego Fernando Francisco Isabel Javier José Juan Lucía Luis Manuel María Miguel Pablo Pedro Pilar Rosa""".split()
)
_CUES = frozenset("name named contact".split())
_FOR = frozenset("address adresse dirección mr mrs ms dr prof herr frau monsieur madame mme señor señora name phone tel telephone call mobile fax mail email contact ssn account iban telefon handy konto téléphone courriel teléfono correo cuenta".split())
_AGAINST = frozenset("version isbn issn order invoice total page pages year years price id ref no nr figure table bestellung seite".split())


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _valid_account(text: str) -> bool:
    """Whether the check digits of an international account number are right."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _is_ipv6(text: str) -> bool:
    try:
        return sum(map(bool, text.split(":"))) > 1 and bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def _words_before(text: str, start: int) -> list[str]:
    return re.findall(r"[^\W\d_]+", text[max(0, start - 40) : start].lower())[-3:]


def _patterned(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans of the kinds that a pattern proposes, numbers left out."""
    if "at]" in text or "at)" in text:
        yield from ((m.start(), 4, m.end()) for m in _SPELLED.finditer(text))
    if " dot " in text and " at " in text:
        yield from ((m.start(), 4, m.end()) for m in _SPOKEN.finditer(text))
    if _DIGIT.search(text):
        yield from ((m.start(), 6, m.end()) for m in _ACCOUNT.finditer(text))
        yield from ((m.start(), 8, m.end()) for m in _STREET.finditer(text))
    if ":" in text:
        yield from ((m.start(), 7, m.end()) for m in _IPV6.finditer(text) if _is_ipv6(m[0]))
    for m in _NAME.finditer(text):
        if m[1] or m[3] in _FIRST_NAMES or _CUES.intersection(_words_before(text, m.start())[-1:]):
            yield m.start(2), 9, m.end()


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of all spans of the base kinds."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Numbers of seven digits or more between two places; a run of several is cut where one of a known layout begins and ends."""
    for run in _NUMBER.finditer(text, start, end):
        at = run.start()
        for known in _IN_RUN.finditer(text, at, run.end()):
            yield from (m.span() for m in _NUMBER.finditer(text, at, known.start()))
            yield known.span()
            at = known.end()
        yield from (m.span() for m in _NUMBER.finditer(text, at, run.end()))


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """The base spans and, clear of them, those that are left to the classifier."""
    base = base_spans(text)
    spans, at, reached = list(base), 0, 0
    for start, kind, end in sorted(_patterned(text)):
        while at < len(base) and base[at][0] < end:
            reached = max(reached, base[at][2])
            at += 1
        if start >= reached:
            spans.append((start, kind, end))
            reached = end
    if _DIGIT.search(text):
        reached = 0
        for start, _, end in [*sorted(spans), (len(text), 0, 0)]:
            if start > reached:
                spans += [(a, 5, b) for a, b in _numbers(text, reached, start)]
            reached = max(reached, end)
    return sorted(spans)


def describe(text: str, start: int, kind: int, end: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Votes of the labelers (1 personal, -1 not, 0 no opinion) and the features of a span."""
    span = text[start:end]
    digits = "".join(c for c in span if "0" <= c <= "9")
    before = _words_before(text, start)
    layout = 1 if kind in (0, 1, 3, 7, 8) or _LAYOUTS.fullmatch(span) else 0
    checked = (1 if _luhn(digits) else -1) if 12 <= len(digits) <= 19 and kind in (2, 5) else 0
    listed = (1 if re.split(r"[^A-Za-z0-9]+", span.rstrip("])"))[-1].lower() in _ENDINGS else -1) if kind in (0, 4) else 0
    if kind == 6:
        checked = layout = int(_valid_account(span))
        checked = checked or -1
    elif kind == 9:
        layout = int(re.split("[ -]", span)[0] in _FIRST_NAMES)
        listed = layout or -1
    context = 1 if _FOR.intersection(before) else -1 if _AGAINST.intersection(before) else 0
    plain = -1 if kind == 5 and (len(span) == len(digits) or len(set(digits)) < 4) else int(kind != 5)
    follows = text[end : end + 1]
    features = (
        kind, min(len(digits), 20), len(set(span) - set("0123456789")) if kind == 5 else 0, context + 1,
        int(follows.isalnum()) + 2 * int(text[start - 1 : start].isalnum() if start else False), layout,
    )
    return (layout, checked, listed, context, plain), features


_FEATURE_SIZES = (len(KINDS), 21, 8, 3, 4, 2)


def _columns(features: np.ndarray) -> np.ndarray:
    limits = np.array(_FEATURE_SIZES)
    return np.minimum(features, limits - 1) + np.concatenate([[0], np.cumsum(limits)[:-1]])


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Belief that each vote pattern belongs to personal data, by expectation-maximisation.

    Starts from the majority of votes; a labeler's opinion then counts by how it
    goes with what the others say.
    """
    belief = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        logs = np.zeros(len(votes))
        for share, sign in ((belief, 1), (1 - belief, -1)):
            weight = share * counts
            logs += sign * np.log(weight.sum() + 1)
            for labeler in votes.T:
                seen = np.bincount(labeler + 1, weight, minlength=3) + 1
                logs += sign * np.log(seen / seen.sum())[labeler + 1]
        belief = 1 / (1 + np.exp(-np.clip(logs, -30, 30)))
    return belief


def _fit(features: np.ndarray, belief: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic model, one for each value of each feature."""
    columns, weights = _columns(features), np.zeros(sum(_FEATURE_SIZES))
    scale = np.bincount(columns.ravel(), np.repeat(counts, columns.shape[1]), minlength=len(weights)) + 1
    for _ in range(rounds):
        error = (belief - 1 / (1 + np.exp(-weights[columns].sum(axis=1)))) * counts
        slope = np.bincount(columns.ravel(), np.repeat(error, columns.shape[1]), minlength=len(weights))
        weights += slope / scale - 1e-4 * weights
    return weights


def _describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for span in proposed_spans(text or ""):
                seen[describe(text, *span)] += 1
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([v for v, _ in seen], pa.list_(pa.int32())),
            pa.array([f for _, f in seen], pa.list_(pa.int32())),
            pa.array(list(seen.values()), pa.int64()),
        ],
        ["votes", "features", "n"],
    )


def learn_classifier(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of the span classifier, from the votes on all spans of all rows.

    Votes and features have few values, so Spark counts the spans by their
    combinations and only those counts reach the driver.
    """
    found = documents.select(F.col(text_col).cast("string")).mapInArrow(
        _describe_all, "votes array<int>, features array<int>, n long"
    )
    rows = found.groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").collect()
    if not rows:
        return np.zeros(sum(_FEATURE_SIZES))
    votes, features = np.array([r["votes"] for r in rows]), np.array([r["features"] for r in rows])
    counts = np.array([r["n"] for r in rows], dtype=float)
    return _fit(features, reliabilities(votes, counts), counts)


def _finder(weights: Broadcast):
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        known, found = weights.value, []
        for text in texts.tolist():
            kept = []
            for start, kind, end in proposed_spans(text or ""):
                if kind < len(BASE) or known[_columns(np.array(describe(text, start, kind, end)[1]))].sum() > 0:
                    kept.append({"kind": KINDS[kind], "start": start, "end": end})
            found.append(kept)
        return pd.Series(found, dtype=object)

    return find


def personal_data_in(text: Column, weights: np.ndarray) -> Column:
    """Spans of personal data as an array of kind, start and end (characters, end left out), in order."""
    return _finder(SparkSession.active().sparkContext.broadcast(weights))(text.cast("string"))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``findings`` of every row, with a classifier learned from the same rows.

    A missing text counts as empty and has no findings. Repeated rows and rows
    without an id are searched like any other.
    """
    weights = learn_classifier(documents, text_col)
    return documents.select(F.col(id_col), personal_data_in(F.col(text_col), weights).alias("findings"))
