"""Business health reports: overrides, stored reports, history, lookup, the
flattened KPI view and the payloads handed to the narrative writers.

A report row holds, per company and period, the business profile, the three
snapshots and the three KPI sets as JSON text.  KPI sets map a category to
its metrics' display texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import blank_or_null, strip_ws, when_blank
from tillbook.operators.kpis import LAYOUTS, kpi_set_struct, metrics, with_kpi_values
from tillbook.operators.onboarding import normalize_shops
from tillbook.operators.periods import PERIOD_KEYS
from tillbook.operators.snapshots import (
    FINANCIAL_FIELDS, MARKETING_FIELDS, OPERATING_FIELDS, snapshot_structs,
)

SNAPSHOT_FIELDS = {"financial": FINANCIAL_FIELDS, "marketing": MARKETING_FIELDS,
                   "operating": OPERATING_FIELDS}
DOMAINS = tuple(SNAPSHOT_FIELDS)
KPI_COLUMNS = tuple(m for domain in LAYOUTS for m in metrics(domain))
OVERRIDE_SCHEMA = ("struct<financial: map<string,string>, marketing: map<string,string>, "
                   "operating: map<string,string>>")

# Labels of the KPI domains in the flattened view.
DOMAIN_LABELS = {"financial": "Financial", "marketing": "Marketing", "operating": "Operations"}

# Fixed parts of the business profile.
DEFAULT_INDUSTRY = "Retail"
BUSINESS_MODEL = "Retail"
STAGE = "SME"
STRATEGIC_PRIORITY = "Operational Efficiency"

# Which KPI domains each adviser receives.
ROLE_DOMAINS = (
    ("CFO", ("financial",)),
    ("CMO", ("marketing",)),
    ("COO", ("operating",)),
    ("Consultant", ("financial", "marketing", "operating")),
)

COMPLETE = "Complete"
ERROR = "Error"
FINISHED_STATUSES = (COMPLETE, ERROR)
INVALID_OVERRIDES = "overrides are not valid JSON"


def override_validity(overrides: Column) -> Column:
    """True for no overrides or a JSON object; false for text that is not one."""
    return overrides.isNull() | F.from_json(overrides, "map<string,string>").isNotNull()


def with_overrides(snapshots: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Snapshot structs with user values replacing named fields.

    ``overrides`` has the period keys and an ``overrides`` JSON text with
    optional ``financial``, ``marketing`` and ``operating`` objects.  Only
    fields present in a domain's object change (an explicit null stays null);
    derived fields are not recomputed, other domains are untouched and unknown
    keys are dropped.  Periods whose text is not valid JSON keep their values
    and get ``valid`` false.  A value that is not a number is left out and named in
    ``ignored``; the others hold.  Overridden structs carry doubles.
    """
    if overrides is None:
        rows = snapshots.withColumn("overrides", F.lit(None).cast("string"))
    else:
        rows = snapshots.join(overrides.select(*PERIOD_KEYS, "overrides"),
                              list(PERIOD_KEYS), "left")
    valid = override_validity(F.col("overrides"))
    parsed = F.when(valid, F.from_json(F.col("overrides"), OVERRIDE_SCHEMA))
    rows = rows.withColumn("valid", valid).withColumn("_ov", parsed)
    structs, ignored = [], []
    for domain, fields in SNAPSHOT_FIELDS.items():
        supplied = F.col("_ov")[domain]
        not_a_number = {f: supplied[f].isNotNull() & supplied[f].try_cast("double").isNull() for f in fields}
        structs.append(F.struct(*[
            F.when(F.coalesce(F.map_contains_key(supplied, f), F.lit(False)) & ~not_a_number[f],
                   supplied[f].try_cast("double"))
            .otherwise(F.col(domain)[f].cast("double")).alias(f) for f in fields]).alias(domain))
        ignored += [F.when(bad, F.lit(f"{domain}.{f}")) for f, bad in not_a_number.items()]
    return rows.select(*PERIOD_KEYS, *structs, "valid",
                       F.array_compact(F.array(*ignored)).alias("ignored"))


def apply_overrides(snapshots: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Long form of the overridden snapshots: one row per period, domain and field."""
    wide = with_overrides(snapshots, overrides)
    cells = F.array(*[F.struct(F.lit(domain).alias("domain"), F.lit(f).alias("field"),
                               F.col(domain)[f].alias("value"))
                      for domain, fields in SNAPSHOT_FIELDS.items() for f in fields])
    return wide.select(*PERIOD_KEYS, F.inline(cells), "valid")


def business_profiles(companies: DataFrame) -> DataFrame:
    """The business profile of every company, from its stored shop settings."""
    settings = normalize_shops(companies).select("company", "shop_name", "shop_type")
    rows = companies.select(F.col("name").alias("company")).join(settings, "company", "left")
    industry = F.when(F.col("shop_type").isNull() | (F.col("shop_type") == F.lit("")),
                      F.lit(DEFAULT_INDUSTRY)).otherwise(F.col("shop_type"))
    name = F.when(F.col("shop_name").isNull() | (F.col("shop_name") == F.lit("")),
                  F.col("company")).otherwise(F.col("shop_name"))
    return rows.select("company", F.struct(
        name.alias("companyName"), industry.alias("industry"),
        F.lit(BUSINESS_MODEL).alias("businessModel"), F.lit(STAGE).alias("stage"),
        F.lit(STRATEGIC_PRIORITY).alias("strategicPriority"), F.lit("").alias("mission"),
        F.lit("").alias("vision"), F.lit("").alias("competitors")).alias("profile"))


def kpi_sets(overridden: DataFrame) -> DataFrame:
    """Per period: the three KPI sets as structs (category -> metric -> text)."""
    return with_kpi_values(overridden).select(
        *PERIOD_KEYS, "valid", "ignored", "financial", "marketing", "operating",
        *[kpi_set_struct(d).alias(f"{d}_kpis") for d in LAYOUTS])


def _report_columns(ok: Column, failure: Column, created_at) -> list[Column]:
    """What is stored of a report beside its keys, from the columns of ``kpi_sets`` and a profile."""
    created = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    return [
        F.to_json("profile").alias("profile"),
        *[F.to_json(F.col(d)).alias(f"{d}_snapshot") for d in DOMAINS],
        *[F.when(ok, F.to_json(F.col(f"{d}_kpis"))).alias(f"{d}_kpis") for d in DOMAINS],
        failure.alias("error_log"), created.alias("creation")]


def health_reports(snapshots: DataFrame, companies: DataFrame,
                   overrides: DataFrame | None = None, created_at=None) -> DataFrame:
    """One report row per period, still without a name.

    Overrides that are not numbers are named in the error log.  A period with invalid overrides gets
    status 'Error', an error log and no KPI sets.
    """
    sets = kpi_sets(with_overrides(snapshots, overrides))
    rows = sets.join(business_profiles(companies), "company", "left")
    ok = F.col("valid")
    failure = F.when(~ok, F.lit(INVALID_OVERRIDES)).when(F.size("ignored") > 0, F.concat(
        F.lit("overrides that are not numbers: "), F.array_join("ignored", ", ")))
    return rows.select(*PERIOD_KEYS, F.when(ok, F.lit(COMPLETE)).otherwise(F.lit(ERROR)).alias("status"),
                       *_report_columns(ok, failure, created_at))


# Types of JSON values that can replace a snapshot field; null (VOID) counts as 0.
NUMBER_TYPES = "^(BIGINT|DECIMAL|DOUBLE|FLOAT|VOID)"
VALUES = "map<string,variant>"


def _numbers(given: Column, fields: tuple[str, ...]) -> Column:
    """The finite numbers among JSON values whose names are exactly those of fields."""
    usable = F.map_filter(given, lambda name, value: name.isin(*fields) & F.schema_of_variant(value).rlike(NUMBER_TYPES))
    doubles = F.transform_values(usable, lambda _, value: F.coalesce(F.try_variant_get(value, "$", "double"), F.lit(0.0)))
    return F.map_filter(doubles, lambda _, value: F.abs(value) < float("inf"))


def _prefixed(names: Column, prefix: str) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit(prefix), name))


def typed_overrides(requests: DataFrame) -> DataFrame:
    """The requests with their ``overrides`` text read as JSON, each value by its own type.

    Adds a map of numbers per domain, ``ignored`` (names of values that are no finite
    numbers or fit no field) and ``problem``, which says why a text cannot be used: it is not one JSON object (an object
    that names a key twice is none), or the entry of a domain is not an object.
    A null or empty text holds nothing.
    """
    text = F.when(F.col("overrides") != F.lit(""), F.col("overrides"))
    # Inside brackets, anything behind the object makes a second element or an error.
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")) == 1
    rows = requests.withColumn("_all", F.when(alone, F.try_variant_get(F.try_parse_json(text), "$", VALUES)))
    problem = F.when(text.isNotNull() & F.col("_all").isNull(), F.lit("overrides are not a JSON object"))
    numbers, ignored = {}, []
    for domain, fields in SNAPSHOT_FIELDS.items():
        given = F.try_variant_get(F.col("_all")[domain], "$", VALUES)
        problem = problem.when(F.map_contains_key("_all", domain) & given.isNull(),
                               F.lit(f"{domain} overrides are not an object"))
        numbers[domain] = _numbers(given, fields)
        unused = F.array_except(F.map_keys(given), F.map_keys(numbers[domain]))
        ignored.append(_prefixed(unused, f"{domain}."))
    nothing = F.array().cast("array<string>")
    return rows.select(
        *requests.columns, problem.alias("problem"),
        *[values.alias(f"{domain}_numbers") for domain, values in numbers.items()],
        F.concat(*[F.coalesce(names, nothing) for names in ignored]).alias("ignored"))


def requested_reports(requests: DataFrame, tables, created_at=None) -> DataFrame:
    """One report row per request, still without a name: status, KPI values, and what is stored of a report.

    ``requests`` has request, company, from_date, to_date and overrides.  Snapshots are
    computed once per company and period, however many requests share them, and for known
    companies only.  A request that fails keeps its row, with the reason and without KPIs.
    """
    known = tables.companies.select(F.col("name").alias("company"), F.lit(True).alias("known"))
    asked = typed_overrides(requests).join(known, "company", "left")
    problem = F.when(F.col("known").isNull(), F.lit("unknown company")).otherwise(F.col("problem"))
    asked = asked.withColumn("problem", problem)
    periods = asked.where("problem is null").select(*PERIOD_KEYS).distinct()
    rows = asked.join(snapshot_structs(tables, periods), list(PERIOD_KEYS), "left")
    corrected = [F.struct(*[
        F.coalesce(F.col(f"{d}_numbers")[f], F.col(d)[f].cast("double")).alias(f) for f in fields]).alias(d)
        for d, fields in SNAPSHOT_FIELDS.items()]
    rows = with_kpi_values(rows.select("request", *PERIOD_KEYS, "problem", "ignored", *corrected))
    rows = rows.select("*", *[kpi_set_struct(d).alias(f"{d}_kpis") for d in LAYOUTS]).join(
        business_profiles(tables.companies), "company", "left")
    ok = F.col("problem").isNull()
    return rows.select(
        "request", *PERIOD_KEYS, F.when(ok, F.lit(COMPLETE)).otherwise(F.lit(ERROR)).alias("report_status"),
        *[F.when(ok, F.col(m)).alias(m) for m in KPI_COLUMNS],
        F.col("ignored").alias("ignored_overrides"), *_report_columns(ok, F.col("problem"), created_at))


def briefing_inputs(snapshots: DataFrame, companies: DataFrame,
                    overrides: DataFrame | None = None) -> DataFrame:
    """Per period and adviser role, the profile and KPI payload as JSON text."""
    sets = kpi_sets(with_overrides(snapshots, overrides)).join(
        business_profiles(companies), "company", "left")
    payloads = F.array(*[
        F.struct(F.lit(role).alias("role"), F.to_json(F.struct(
            F.col("profile").alias("profile"),
            F.struct(*[F.col(f"{d}_kpis").alias(d) for d in domains]).alias("kpis")))
            .alias("payload"))
        for role, domains in ROLE_DOMAINS])
    return sets.select(*PERIOD_KEYS, F.inline(payloads))


# The adviser who reads what the others wrote, and what stands for a missing text.
CONSULTANT, MARKET = "Consultant", "Market"
NO_MARKET_BRIEF, NO_RESPONSE = "No market intelligence gathered.", "No response."


def complete_briefings(inputs: DataFrame, texts: DataFrame) -> DataFrame:
    """Briefings with the month's market brief and, for the consultant, the other advisers' reports.

    ``texts`` are written outside.  Of several for one role the latest created counts, then the
    one with the largest name, even where its body is null.
    """
    month = ["company", "from_date"]
    others = [role for role, _ in ROLE_DOMAINS if role != CONSULTANT]

    def latest(role: str) -> Column:
        # In a struct, a null body stays beside its time.
        found = F.max(F.when(F.col("role") == role, F.struct("creation", "name", "body")))
        return found["body"].alias(f"{role.lower()}_text")

    known = texts.groupBy(*month).agg(*[latest(role) for role in (MARKET, *others)])
    brief = F.when(~blank_or_null("market_text"), strip_ws("market_text")).otherwise(F.lit(NO_MARKET_BRIEF))
    return inputs.join(known, month, "left").select(
        *inputs.columns, brief.alias("market_brief"),
        *[F.when(F.col("role") == CONSULTANT, when_blank(f"{role.lower()}_text", F.lit(NO_RESPONSE)))
          .alias(f"{role.lower()}_report") for role in others])


def report_history(reports: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most recent finished or failed reports, ranked from 1."""
    order = [F.col("creation").desc(), F.col("company").asc()]
    top = reports.where(F.col("status").isin(*FINISHED_STATUSES)).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "company", "from_date", "to_date", "status", "creation")


def report_lookup(reports: DataFrame, name: str) -> DataFrame:
    """One stored report by name: metadata, KPI sets and error, no snapshots."""
    return reports.where(F.col("name") == F.lit(name)).select(
        "name", *PERIOD_KEYS, "status", "financial_kpis", "marketing_kpis", "operating_kpis",
        "error_log")


def kpi_long(reports: DataFrame) -> DataFrame:
    """Stored KPI sets flattened to one row per domain, category and metric.

    Each JSON level is parsed and exploded on its own, so a set that is not
    valid JSON, or a category that is empty or not an object, yields no rows
    without hiding the other categories of the same set.
    """
    per_domain = reports.select(*PERIOD_KEYS, F.inline(F.array(*[
        F.struct(F.lit(DOMAIN_LABELS[d]).alias("domain"), F.col(f"{d}_kpis").alias("doc"))
        for d in DOMAINS])))
    categories = per_domain.select(
        *PERIOD_KEYS, "domain",
        F.explode(F.from_json("doc", "map<string,string>")).alias("category", "body"))
    metrics = categories.select(
        *PERIOD_KEYS, "domain", "category",
        F.explode(F.from_json("body", "map<string,string>")).alias("metric", "value"))
    return metrics.select(
        *PERIOD_KEYS, "domain", F.replace("category", F.lit("_"), F.lit(" ")).alias("category"),
        F.replace("metric", F.lit("_"), F.lit(" ")).alias("metric"), "value")
