"""Registration requests: form rules, taken keys and in-order account creation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage

REQUIRED = ("first_name", "last_name", "email", "username", "security_code", "password", "confirm_password")

# Unicode white space.
_SPACE = r"\t\n\x0B\f\r\x{85}\p{Z}"
# one @, no white space, a non-empty local part and a dot inside the domain
EMAIL_SHAPE = rf"\A[^{_SPACE}@]+@[^{_SPACE}@]+\.[^{_SPACE}@]+\z"
SECURITY_CODE = r"\A[0-9]{4}\z"


def _present(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != F.lit(""))


def _browser_email(c: Column) -> Column:
    """The value an email input submits: line breaks removed, ASCII white space trimmed."""
    no_breaks = F.regexp_replace(c, r"[\r\n]", "")
    return F.regexp_replace(no_breaks, r"\A[\t\n\f\r ]+|[\t\n\f\r ]+\z", "")


def validate_signups(signups: DataFrame) -> DataFrame:
    """Every form rule a registration request breaks, in a fixed order; valid when none."""
    checks = [F.when(~_present(f), F.lit(f"{f}_required")) for f in REQUIRED]
    checks.append(F.when(_present("email") & ~_browser_email(F.col("email")).rlike(EMAIL_SHAPE), F.lit("email_format")))
    checks.append(
        F.when(
            _present("password") & _present("confirm_password") & (F.col("password") != F.col("confirm_password")),
            F.lit("password_mismatch"),
        )
    )
    checks.append(F.when(_present("password") & (F.length("password") < 8), F.lit("password_short")))
    checks.append(
        F.when(_present("security_code") & ~F.col("security_code").rlike(SECURITY_CODE), F.lit("security_code_format"))
    )
    errors = F.array_compact(F.array(*checks))
    return signups.select("seq", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


def flag_taken_keys(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per request: whether its username and, independently, its email belong to a stored account."""
    users = accounts.select(F.col("username"), F.lit(True).alias("_u")).dropDuplicates(["username"])
    emails = accounts.select(F.col("email"), F.lit(True).alias("_e")).dropDuplicates(["email"])
    joined = signups.select("seq", "username", "email").join(users, on="username", how="left").join(
        emails, on="email", how="left"
    )
    return joined.select(
        "seq",
        (_present("username") & F.coalesce(F.col("_u"), F.lit(False))).alias("username_taken"),
        (_present("email") & F.coalesce(F.col("_e"), F.lit(False))).alias("email_taken"),
    )


def signup_error_maps(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Taken-key conflicts as a field-to-error map and its compact JSON, failed fields only."""
    flags = flag_taken_keys(signups, accounts)
    full = F.create_map(
        F.lit("username"), F.when(F.col("username_taken"), F.lit("taken")),
        F.lit("email"), F.when(F.col("email_taken"), F.lit("taken")),
    )
    errors = F.map_filter(full, lambda k, v: v.isNotNull())
    return flags.select("seq", errors.alias("errors")).withColumn("errors_json", F.to_json("errors"))


def register_signups(signups: DataFrame, accounts: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Statuses of registration requests processed in ``seq`` order against existing accounts.

    A request is ``missing_field``, else ``username_taken`` if an existing account or an earlier
    accepted request has its username, else ``email_taken`` likewise for its email, else ``ok``.
    A rejected request reserves nothing.

    Sequential in spirit, but computed in parallel rounds (a lexicographically-first maximal
    independent set): every undecided request that comes first among the undecided holders of both
    of its keys is accepted, and undecided requests sharing a key with a newly accepted, earlier
    request are rejected. Each round cuts lineage into the shared checkpoint folder. Reasons are
    assigned at the end against the accepted requests that precede each rejected one.
    """
    c = F.col
    base = signups.select("seq", "id", "username", "email", *[f for f in REQUIRED if f not in ("username", "email")])
    missing = F.lit(False)
    for f in ("first_name", "last_name", "email", "username", "password", "security_code"):
        missing = missing | c(f).isNull()
    base = base.withColumn("_missing", missing)
    users = accounts.select("username").distinct().withColumn("_u_taken", F.lit(True))
    emails = accounts.select("email").distinct().withColumn("_e_taken", F.lit(True))
    base = base.join(users, on="username", how="left").join(emails, on="email", how="left")
    pending = base.filter(~c("_missing") & c("_u_taken").isNull() & c("_e_taken").isNull()).select(
        "seq", "username", "email"
    )
    pending = cut_lineage(pending)
    accepted = None
    rounds = 0
    while True:
        if pending.isEmpty():
            break
        first_u = pending.groupBy("username").agg(F.min("seq").alias("_fu"))
        first_e = pending.groupBy("email").agg(F.min("seq").alias("_fe"))
        marked = pending.join(first_u, on="username").join(first_e, on="email")
        winners = marked.filter((c("seq") == c("_fu")) & (c("seq") == c("_fe"))).select("seq", "username", "email")
        winners = cut_lineage(winners)
        # Every round's winners stay where they were written.
        accepted = winners if accepted is None else accepted.unionByName(winners)
        win_u = winners.select("username", c("seq").alias("_wu"))
        win_e = winners.select("email", c("seq").alias("_we"))
        rest = pending.join(winners.select("seq"), on="seq", how="left_anti")
        rest = rest.join(win_u, on="username", how="left").join(win_e, on="email", how="left")
        rest = rest.filter(
            ~(F.coalesce(c("_wu") < c("seq"), F.lit(False)) | F.coalesce(c("_we") < c("seq"), F.lit(False)))
        ).select("seq", "username", "email")
        pending = cut_lineage(rest)
        rounds += 1
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"registration did not settle within {max_rounds} rounds")
    if accepted is None:
        accepted = base.sparkSession.createDataFrame([], "seq long, username string, email string")
    first_ok_u = accepted.groupBy("username").agg(F.min("seq").alias("_ok_u"))
    first_ok_e = accepted.groupBy("email").agg(F.min("seq").alias("_ok_e"))
    judged = (
        base.join(accepted.select("seq", F.lit(True).alias("_ok")), on="seq", how="left")
        .join(first_ok_u, on="username", how="left")
        .join(first_ok_e, on="email", how="left")
    )
    status = (
        F.when(c("_missing"), F.lit("missing_field"))
        .when(c("_u_taken") | F.coalesce(c("_ok_u") < c("seq"), F.lit(False)), F.lit("username_taken"))
        .when(c("_e_taken") | F.coalesce(c("_ok_e") < c("seq"), F.lit(False)), F.lit("email_taken"))
        .when(c("_ok"), F.lit("ok"))
    )
    return judged.select("seq", "id", "username", "email", status.alias("status"))


def accepted_accounts(signups: DataFrame, outcomes: DataFrame) -> DataFrame:
    """New account rows, balance 0, for requests registered ``ok``."""
    ok = outcomes.filter(F.col("status") == F.lit("ok")).select("seq")
    rows = signups.join(ok, on="seq", how="left_semi")
    return rows.select(
        "id", "first_name", "last_name", "email", "username", F.lit(0).cast("decimal(18,2)").alias("balance")
    )


# The same queries in SQL, over tables registered under their own names.
FLAG_TAKEN_KEYS_SQL = """
SELECT seq,
  COALESCE(username <> '' AND username IN (SELECT username FROM ledger_accounts), FALSE) AS username_taken,
  COALESCE(email <> '' AND email IN (SELECT email FROM ledger_accounts), FALSE) AS email_taken
FROM signups
"""

VALIDATE_SIGNUPS_SQL = r"""
WITH v AS (
  SELECT seq, list_filter([
    CASE WHEN COALESCE(first_name, '') = '' THEN 'first_name_required' END,
    CASE WHEN COALESCE(last_name, '') = '' THEN 'last_name_required' END,
    CASE WHEN COALESCE(email, '') = '' THEN 'email_required' END,
    CASE WHEN COALESCE(username, '') = '' THEN 'username_required' END,
    CASE WHEN COALESCE(security_code, '') = '' THEN 'security_code_required' END,
    CASE WHEN COALESCE(password, '') = '' THEN 'password_required' END,
    CASE WHEN COALESCE(confirm_password, '') = '' THEN 'confirm_password_required' END,
    CASE WHEN COALESCE(email, '') <> '' AND NOT regexp_matches(
           regexp_replace(regexp_replace(email, '[\r\n]', '', 'g'), '^[\t\n\f\r ]+|[\t\n\f\r ]+$', '', 'g'),
           '^[^\t\n\x0B\f\r\x{85}\p{Z}@]+@[^\t\n\x0B\f\r\x{85}\p{Z}@]+\.[^\t\n\x0B\f\r\x{85}\p{Z}@]+$')
         THEN 'email_format' END,
    CASE WHEN COALESCE(password, '') <> '' AND COALESCE(confirm_password, '') <> '' AND password <> confirm_password
         THEN 'password_mismatch' END,
    CASE WHEN COALESCE(password, '') <> '' AND length(password) < 8 THEN 'password_short' END,
    CASE WHEN COALESCE(security_code, '') <> '' AND NOT regexp_matches(security_code, '^[0-9]{4}$')
         THEN 'security_code_format' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM signups
)
SELECT seq, errors, len(errors) = 0 AS valid FROM v
"""

SIGNUP_ERROR_MAPS_SQL = """
WITH f AS (
  SELECT seq,
    COALESCE(username <> '' AND username IN (SELECT username FROM ledger_accounts), FALSE) AS u,
    COALESCE(email <> '' AND email IN (SELECT email FROM ledger_accounts), FALSE) AS e
  FROM signups
)
SELECT seq,
  map_from_entries(list_filter([CASE WHEN u THEN {'k': 'username', 'v': 'taken'} END,
                                CASE WHEN e THEN {'k': 'email', 'v': 'taken'} END], lambda x: x IS NOT NULL)) AS errors,
  CASE WHEN u AND e THEN '{"username":"taken","email":"taken"}'
       WHEN u THEN '{"username":"taken"}' WHEN e THEN '{"email":"taken"}' ELSE '{}' END AS errors_json
FROM f
"""
