"""Personal data and secrets in texts, by patterns plus a classifier trained on labelers' votes.

Four kinds follow fixed patterns: e-mail and IP addresses, card and phone numbers. Other runs of
letters and digits may be secrets, such as passwords and access keys. On each such run a pattern, a
gazetteer of credential words, the context and the shape vote; expectation-maximisation estimates how
reliable they are, and the resulting probabilities train a naive Bayes classifier over the run's
features, which decides. Everything is column expressions, and positions count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripworks.llm.tables import read, stored
from tripworks.llm.voting import estimated_accuracies, posterior

#: Patterns match from the start of a run only (or where the last match ended) and never backtrack
#: into one, which keeps them linear on long runs of digits or letters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = {
    "email": (EMAIL, "@", lambda m: F.lit(True)),
    "ip": (IP, r"[0-9]\.[0-9]", lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    "card": (CARD, "[0-9]", lambda m: _digits(m).between(16, 19) & _luhn(m)),
    "phone": (PHONE, r"\+[0-9]", lambda m: _digits(m).between(8, 15)),
}
SECRET = "secret"

CREDENTIAL_WORDS = ["password", "passwd", "pwd", "passphrase", "token", "secret", "apikey", "api_key", "access_key", "key", "credential", "auth"]
CONTEXT_CHARS = 24
START_SECRET = 0.5


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", ""))


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Every match as (start, end, match, before, after); an empty array unless ``hint`` is in the text.

    The text between matches gives their positions, and its ends are their context.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("m"), F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next"))
    kind = "array<struct<start:bigint,end:bigint,match:string,before:string,after:string>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["gap"])
        end = begin + F.char_length(x["m"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["m"].alias("match"),
                        F.right(x["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(x["next"], F.lit(2)).alias("after"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    return F.when(text.rlike(hint), F.aggregate(pairs, start, add, lambda state: state["spans"])).otherwise(F.array().cast(kind))


def spans_by_kind(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column per pattern kind, and ``_runs``: possible secrets outside those spans."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    valid = lambda matches, ok: F.filter(matches, lambda x: ok(x["match"]))
    columns = [valid(_matches(text, pattern, hint), ok).alias(f"_{kind}") for kind, (pattern, hint, ok) in KINDS.items()]
    found = docs.select("*", *columns, _matches(text, RUN, "[0-9]").alias("_all_runs"))
    taken = F.concat(*(F.col(f"_{kind}") for kind in KINDS))
    free = lambda run: ~F.exists(taken, lambda t: (t["start"] < run["end"]) & (run["start"] < t["end"]))
    return found.withColumn("_runs", F.filter("_all_runs", free)).drop("_all_runs")


def _credential(run: Column) -> Column:
    return run["before"].rlike(rf"(?i)(?:{'|'.join(CREDENTIAL_WORDS)})['\"]?\s{{0,3}}[:=]?\s{{0,3}}['\"]?$")


def _switches(run: Column) -> Column:
    """How often letters and digits alternate."""
    return F.regexp_count(run["match"], F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"))


def _votes(run: Column) -> dict[str, Column]:
    """Votes on whether a run is a secret: 1 yes, -1 no, 0 abstains."""
    match = run["match"]
    key = "^(?:AKIA|ASIA)[0-9A-Z]{16}$|^(?=.*[a-f])[0-9a-f]{16,}$|^gh[pousr]_[A-Za-z0-9]{36}$"
    return {
        "pattern": F.when(match.rlike(key), 1).otherwise(0),
        "gazetteer": F.when(_credential(run), 1).otherwise(0),
        "context": F.when(run["before"].rlike("[:=]\\s?['\"]?$"), 1)
        .when(run["before"].rlike(r"(?i)(?:version|licen[sc]e|page|chapter|number|no\.)\s*$"), -1).otherwise(0),
        "shape": F.when(_switches(run) >= 4, 1).when(_switches(run) <= 1, -1).otherwise(0),
    }


def _features(run: Column) -> dict[str, Column]:
    """Coarse features of a run, a few values each."""
    match = run["match"]
    share = F.length(F.regexp_replace(match, "[^0-9]", "")) / F.length(match)
    return {
        "length": F.least(F.floor(F.length(match) / 4), F.lit(10)).cast("int"),
        "digits": F.floor(share * 4).cast("int"),
        "switches": F.least(_switches(run), F.lit(6)).cast("int"),
        "one_case": (F.lower(match) == match).cast("int") + 2 * (F.upper(match) == match).cast("int"),
        "credential": _credential(run).cast("int"),
    }


def secret_odds(found: DataFrame) -> tuple[float, dict[str, dict[int, float]]]:
    """(log odds that a run is a secret, the same per feature value), trained on the weighed votes.

    ``found`` has possible secrets in ``_runs``. Without any, nothing is taken for a secret.
    """
    runs = found.select(F.explode("_runs").alias("run"))
    votes, features = _votes(F.col("run")), _features(F.col("run"))
    counted = stored(runs.select(*(c.alias(n) for n, c in (votes | features).items()))
                     .groupBy(*votes, *features).agg(F.count("*").alias("n")), "runs")
    accuracy, share = estimated_accuracies(counted, list(votes), START_SECRET, F.col("n"))
    weighed = counted.select("*", posterior(accuracy, share).alias("p"))
    sides = [F.coalesce(F.sum(F.col("p") * F.col("n")), F.lit(0.0)) + 0.5, F.coalesce(F.sum((1 - F.col("p")) * F.col("n")), F.lit(1.0)) + 0.5]
    yes, no = weighed.agg(*sides).first()
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in features)))
    odds: dict[str, dict[int, float]] = {n: {} for n in features}
    for feature, value, y, n in weighed.select(values.alias("x"), "p", "n").groupBy("x.feature", "x.value").agg(*sides).collect():
        odds[feature][value] = math.log(y / yes) - math.log(n / no)
    return math.log(yes / no), odds


def _is_secret(run: Column, prior: float, odds: dict[str, dict[int, float]]) -> Column:
    score = F.lit(prior)
    for name, value in _features(run).items():
        known = [F.lit(x) for pair in odds[name].items() for x in pair]
        if known:
            score = score + F.coalesce(F.element_at(F.create_map(*known), value), F.lit(0.0))
    return score > 0


def marked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_spans``: (kind, start, end) of all personal data, by kind and then by start.

    The kinds come in the order of ``KINDS``, secrets last. A null text is empty and has no spans.
    Rows are marked one by one, so repeated rows get equal spans.
    """
    found = spans_by_kind(docs)
    prior, odds = secret_odds(found)
    label = lambda spans, kind: F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"], x["end"]))
    secrets = F.filter("_runs", lambda run: _is_secret(run, prior, odds))
    spans = F.concat(*(label(F.col(f"_{kind}"), kind) for kind in KINDS), label(secrets, SECRET))
    return found.select(*(F.col(f"`{c}`") for c in docs.columns), spans.alias("_spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    A column n_chars, if there is one, is brought up to date. Spans that overlap are replaced together,
    under the kind of the first. A null text stays null.
    """
    text = F.col("text")
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    ordered = F.array_sort(F.transform("_spans", lambda x: F.struct(x["start"], x["end"], x["kind"])))

    def replace(state: Column, x: Column) -> Column:
        label = F.when(x["start"] >= state["at"], F.concat(
            F.substring(text, state["at"].cast("int") + 1, (x["start"] - state["at"]).cast("int")), F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["out"], label).alias("out"), F.greatest(state["at"], x["end"]).alias("at"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"].cast("int") + 1, F.char_length(text)))
    # The table's own columns wait in one of their own, so that none can clash with the spans'.
    found = marked(docs.select(F.struct("*").alias("document"), "text"))
    changed = found.withColumn("text", F.when(F.size("_spans") > 0, F.aggregate(ordered, start, replace, rest)).otherwise(text))
    document = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.when(F.size("_spans") > 0, F.char_length("text").cast("long")).otherwise(F.col("document.n_chars")))
    return changed.select(document.alias("document")).select("document.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in a folder's documents, with counts and a digest of the fixed kinds."""
    found = marked(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("_spans", lambda x: x["kind"] != SECRET)
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("_spans")).alias("spans"))
