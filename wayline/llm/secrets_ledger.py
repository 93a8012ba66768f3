"""Scan every version of every text for secrets, each version once per rule.

Texts are addressed by the SHA-256 of their content. A ledger table remembers
which rules have seen which content, and what they found; a scan reads only the
texts with rules still pending, appends its results to the ledger, and joins the
findings back to all ids that hold the content. A changed rule gets a new version
number and is then the only one to run again. Everything is DataFrame code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayline.workspace import path_exists

LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has at least ``least`` characters.

    ``hints`` are strings of which a text with a match holds at least one.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    hints: tuple[str, ...] = ()
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Base kinds first; findings with the same start are listed in this order.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
        (":", "="),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18, 0, ("AKIA",)),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("PRIVATE KEY-----",)),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}", hints=("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", hints=("eyJ",)),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}", hints=("AIza",)),
)
BASE = ("assign", "access", "hex")


def _matches(text: Column, rule: Rule) -> Column:
    """The matches of a rule and the lengths of the texts between them, which give their positions."""
    may = F.lit(not rule.hints)
    for hint in rule.hints:
        may = may | text.contains(hint)
    found = F.struct(
        F.lit(rule.name).alias("rule"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gaps"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("matches"),
    )
    return F.when(F.array_contains("pending", rule.name) & may & text.rlike(rule.pattern), found)


def _findings(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows ``blob, rule, start, end``, in characters from 0 with the end left out."""
    kinds = texts.select("blob", F.explode(F.array_compact(F.array(*[_matches(F.col("text"), r) for r in rules]))).alias("m"))
    single = kinds.select("blob", "m.rule", "m.gaps", F.posexplode("m.matches").alias("i", "match"))
    width = F.length("match")
    single = single.withColumn("through", F.element_at("gaps", F.col("i") + 1) + width).drop("gaps")
    single = single.dropDuplicates(["blob", "rule", "i"])  # a repeated row is read twice
    passed = F.lit(False)
    for rule in rules:
        part = F.regexp_extract("match", rule.pattern, rule.group) if rule.group else F.col("match")
        passed = F.when(F.col("rule") == rule.name, F.length(part) >= rule.least).otherwise(passed)
    so_far = Window.partitionBy("blob", "rule").orderBy("i")
    placed = single.select(
        "blob", "rule", passed.alias("passed"), width.alias("width"),
        F.sum("through").over(so_far).cast("int").alias("end"),
    )
    return placed.where("passed").select("blob", "rule", (F.col("end") - F.col("width")).alias("start"), "end")


def scan_secrets(
    documents: DataFrame,
    ledger_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` has not seen and return the findings of every row.

    Returns one row per row of ``documents``: the id, ``blob`` (SHA-256 of the
    text) and ``findings``, an array of kind, start and end in the order of start
    and of ``rules``. A missing text counts as empty and has no findings. Repeated
    rows and rows without an id are reported like any other, and other columns
    are not looked at. A run that breaks off leaves the ledger as it was.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = documents.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    seen = spark.createDataFrame([], LEDGER)
    if path_exists(spark, ledger_path):
        seen = spark.read.schema(LEDGER).parquet(ledger_path)
    names = F.array(*[F.lit(r.name) for r in rules])

    done = seen.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
    pending = (
        docs.select("blob", "id").groupBy("blob").agg(F.min("id").alias("id"))
        .join(done, "blob", "left")
        .select("blob", "id", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("pending"))
        .where(F.size("pending") > 0)
    )
    wanted = pending.select(F.col("blob").alias("new_blob"), F.col("id").alias("new_id"), "pending")
    same = F.col("id").eqNullSafe(F.col("new_id")) & (F.col("blob") == F.col("new_blob"))
    texts = docs.join(wanted, same).select("blob", "text", "pending")
    found = _findings(texts, rules).groupBy("blob").agg(F.collect_list(F.struct("rule", "start", "end")).alias("findings"))
    new = pending.join(found, "blob", "left").select(
        "blob", F.col("pending").alias("rules"), F.coalesce("findings", F.array().cast("array<struct<rule:string,start:int,end:int>>")).alias("findings")
    )
    new.write.mode("append").parquet(ledger_path)

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    known = spark.read.schema(LEDGER).parquet(ledger_path).where(F.size("findings") > 0)
    known = known.groupBy("blob").agg(F.flatten(F.collect_set("findings")).alias("all"))
    current = F.filter("all", lambda f: F.array_contains(names, f["rule"]))
    ordered = F.array_sort(
        F.transform(
            current,
            lambda f: F.struct(
                f["start"].alias("start"), F.element_at(order, f["rule"]).alias("at"), f["end"].alias("end"),
                F.substring_index(f["rule"], "@", 1).alias("kind"),
            ),
        )
    )
    plain = F.transform(ordered, lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return docs.select("id", "blob").join(known.select("blob", plain.alias("findings")), "blob", "left").select(
        F.col("id").alias(id_col), "blob",
        F.coalesce("findings", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("findings"),
    )
