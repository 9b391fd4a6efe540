"""Read definition text as a table of tokens, without a parser.

One regular expression splits a definition into string literals, comments,
(dotted, possibly backticked) names and single other characters, each with
the whitespace that follows it (``full``); ``tok`` is the token without that
whitespace.  Joining ``full`` in order gives back the text exactly.  ``posexplode`` turns
each definition into token rows, and window functions over a definition's
tokens add what a reference finder needs: parenthesis depth, the enclosing
parenthesised scope, the previous and next significant token, and the last
clause keyword seen in the same scope.

Windows are partitioned by definition, so a task holds at most the tokens of
one definition, which is one text value to begin with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One name part: a backticked identifier (`` doubles a backtick) or a bare word.
NAME_PART = r"(?:`[^`]*+(?:``[^`]*+)*+`|[\p{L}\p{N}_$]++)"
NAME = NAME_PART + r"(?:\." + NAME_PART + r")*+"
# Alternatives, in order: quoted strings, block and line comments, dotted
# names, any other single character, each followed by its whitespace; or the
# whitespace that opens a text.  Quantifiers are possessive so long literals
# and comments do not recurse in the regex engine.
TOKEN_PATTERN = (
    r"(?s)(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'"
    r'|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|/\*[^*]*+(?:\*(?!/)[^*]*+)*+\*/"
    r"|--[^\n]*+"
    r"|" + NAME +
    r"|[^\s])\s*+"
    r"|\s++"
)

# Keywords that start a clause; a comma continues the FROM clause only while
# FROM is the latest of these in its parenthesised scope.
CLAUSE_KEYWORDS = ("SELECT", "FROM", "WHERE", "GROUP", "HAVING", "ORDER", "LIMIT", "UNION",
                   "INTERSECT", "EXCEPT", "MINUS", "WINDOW", "QUALIFY", "SORT", "CLUSTER",
                   "DISTRIBUTE", "WITH", "OFFSET")
# Words after FROM or JOIN that are not relation names.
NOT_RELATIONS = ("LATERAL", "VALUES", "SELECT", "WITH", "TABLE", "UNNEST")


def token_partitions(spark) -> int:
    """Tasks for token tables.

    A definition explodes into hundreds of token rows, so the few rows of
    text are spread over every core before exploding.  Left alone, adaptive
    execution would merge the small shuffle of texts into one partition and
    run all token windows in one task.  An explicit count that differs from
    the shuffle default keeps this exchange and keeps it from being merged.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n = 2 * cores
    return n + 1 if n == shuffle else n


def tokenize(df: DataFrame, text_col: str, keys: list) -> DataFrame:
    """One row per token: ``keys``, ``pos`` (from 0), ``full`` and ``tok`` (without trailing whitespace)."""
    toks = F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), 0)
    spread = df.repartition(token_partitions(df.sparkSession), *keys)
    return (spread.select(*keys, F.posexplode(toks).alias("pos", "full"))
            .withColumn("tok", F.regexp_replace("full", r"\s+\z", "")))


def _kind(tok: Column) -> Column:
    return (F.when(tok == "", "ws")
            .when(tok.startswith("/*") | tok.startswith("--"), "comment")
            .when((F.length(tok) >= 2) & ((tok.startswith("'") & tok.endswith("'"))
                                          | (tok.startswith('"') & tok.endswith('"'))), "str")
            .when(tok.rlike(r"(?s)^(`.+`|[\p{L}\p{N}_$])"), "name")
            .otherwise("punct"))


def annotate(toks: DataFrame, keys: list) -> DataFrame:
    """Add token kind, depth, and the position where the body starts.

    ``body_pos`` is the first word AS outside quotes, comments and
    parentheses that is followed by whitespace or '('; ``body_off`` is its
    character offset (from 0) in the text.  ``trail`` is the token's
    trailing whitespace.
    """
    tok = F.col("tok")
    w = Window.partitionBy(*keys).orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    paren = F.when(tok == "(", 1).when(tok == ")", -1).otherwise(0)
    t = (toks.withColumn("kind", _kind(tok))
         .withColumn("up", F.when(F.col("kind") == "name", F.upper(tok)).otherwise(tok))
         .withColumn("paren", paren)
         .withColumn("depth_after", F.sum("paren").over(run))
         .withColumn("depth", F.col("depth_after") - F.col("paren"))
         .withColumn("off", F.coalesce(F.sum(F.length("full")).over(before), F.lit(0)))
         .withColumn("trail", F.substr(F.col("full"), F.length(tok) + 1))
         .withColumn("next_raw", F.lead(tok).over(w)))
    is_body_as = ((F.col("kind") == "name") & (F.col("up") == "AS") & (F.col("depth") == 0)
                  & ((F.col("trail") != "") | (F.col("next_raw") == "(")))
    whole = Window.partitionBy(*keys)
    first_as = F.min(F.when(is_body_as, F.struct("pos", "off"))).over(whole)
    return (t.withColumn("body_pos", first_as.getField("pos"))
            .withColumn("body_off", first_as.getField("off")))


def significant(t: DataFrame, keys: list) -> DataFrame:
    """Names, literals and punctuation, with neighbours, scope and clause context."""
    s = t.where(F.col("kind").isin("name", "str", "punct"))
    w = Window.partitionBy(*keys).orderBy("pos")
    s = (s.withColumn("sidx", F.row_number().over(w))
         .withColumn("prev_sig", F.lag("up").over(w))
         .withColumn("prev_sig_2", F.lag("up", 2).over(w))
         .withColumn("next_sig", F.lead("up").over(w))
         .withColumn("inner_depth", F.when(F.col("tok") == "(", F.col("depth_after")).otherwise(F.col("depth"))))
    by_depth = Window.partitionBy(*keys, "inner_depth").orderBy("pos")
    upto = by_depth.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opener = F.last(F.when(F.col("tok") == "(", F.col("pos")), ignorenulls=True).over(upto)
    s = s.withColumn("scope_open", F.coalesce(opener, F.lit(-1)))
    # The last clause keyword at this depth belongs to the current scope exactly
    # when it has the same opener: scopes at one depth follow each other.
    # FROM in "IS DISTINCT FROM" starts none; LATERAL VIEW ends the list of relations.
    is_clause = (F.col("kind") == "name") & (
        (F.col("up").isin(*CLAUSE_KEYWORDS) & ~((F.col("up") == "FROM") & F.coalesce(F.col("prev_sig") == "DISTINCT", F.lit(False))))
        | ((F.col("up") == "LATERAL") & F.coalesce(F.col("next_sig") == "VIEW", F.lit(False))))
    before = by_depth.rowsBetween(Window.unboundedPreceding, -1)
    kw = F.last(F.when(is_clause, F.struct(F.col("scope_open").alias("o"), F.col("up").alias("k"))),
                ignorenulls=True).over(before)
    s = s.withColumn("_kw", kw).withColumn("clause", F.when(F.col("_kw.o") == F.col("scope_open"), F.col("_kw.k"))).drop("_kw")
    # What comes before a token and the run of parentheses that opens right before it.
    lead = F.last(F.when(F.col("tok") != "(", F.struct("up", "clause", "depth", "prev_sig")), ignorenulls=True)
    return s.withColumn("lead", lead.over(w.rowsBetween(Window.unboundedPreceding, -1)))


def scope_closes(s: DataFrame, keys: list) -> DataFrame:
    """Position of the ')' that closes each parenthesised scope, keyed by its opener."""
    return (s.where(F.col("tok") == ")").groupBy(*keys, "scope_open")
            .agg(F.min("pos").alias("close")))


def name_parts(tok: Column) -> Column:
    """Parts of a dotted name with backticks removed, case kept."""
    raw = F.regexp_extract_all(tok, F.lit(r"`(?:[^`]|``)*`|[^.`]+"), 0)
    return F.transform(raw, lambda p: F.when(p.startswith("`"),
                                             F.replace(F.substring(p, 2, F.length(p) - 2), F.lit("``"), F.lit("`")))
                       .otherwise(p))


def reference_tokens(s: DataFrame) -> DataFrame:
    """Significant name tokens in the body that name a relation read by the query.

    A relation follows FROM or JOIN, or a comma while FROM is the current clause
    of its scope; any number of parentheses may open in between, as around
    nested joins.  A name followed by '(' is a function call.  FROM in
    ``IS DISTINCT FROM``, or inside parentheses without a SELECT before it, as in
    ``extract(YEAR FROM t)``, reads nothing.
    """
    lead = F.col("lead")
    in_expression = (lead["up"] == "FROM") & (
        F.coalesce(lead["prev_sig"] == "DISTINCT", F.lit(False)) | ((lead["depth"] > 0) & lead["clause"].isNull()))
    follows = (lead["up"].isin("FROM", "JOIN") & ~in_expression) | ((lead["up"] == ",") & (lead["clause"] == "FROM"))
    return s.where((F.col("kind") == "name") & (F.col("pos") > F.col("body_pos")) & follows
                   & ~F.coalesce(F.col("next_sig") == "(", F.lit(False))
                   & ~F.col("up").isin(*NOT_RELATIONS))


def cte_definitions(s: DataFrame, keys: list) -> DataFrame:
    """CTE names with the end of their body and the scope of their WITH clause."""
    k = list(keys)
    after_as = (F.col("tok") == "(") & (F.col("prev_sig") == "AS")
    # Nearest later '(' that follows AS at the same depth: a running frame over
    # descending positions, so each row is visited once.
    later = Window.partitionBy(*k, "depth").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, -1)
    s2 = s.withColumn("body_open", F.last(F.when(after_as, F.col("pos")), ignorenulls=True).over(later))
    starts_cte = ((F.col("kind") == "name") & (F.col("pos") > F.col("body_pos"))
                  & (F.col("prev_sig").isin("WITH", "RECURSIVE") | ((F.col("prev_sig") == ",") & (F.col("clause") == "WITH")))
                  & ((F.col("next_sig") == "AS") | (F.col("next_sig") == "(")))
    ctes = s2.where(starts_cte).select(*k, F.lower(F.element_at(name_parts(F.col("tok")), 1)).alias("cte_name"), F.col("pos").alias("cte_pos"),
                                        "body_open", F.col("scope_open").alias("with_open"))
    closes = scope_closes(s, k)
    body = closes.select(*k, F.col("scope_open").alias("body_open"), F.col("close").alias("body_close"))
    scope = closes.select(*k, F.col("scope_open").alias("with_open"), F.col("close").alias("with_close"))
    return ctes.join(body, [*k, "body_open"], "left").join(scope, [*k, "with_open"], "left")


def shadowed_by_cte(refs: DataFrame, ctes: DataFrame, keys: list) -> DataFrame:
    """One-part references that name a CTE in scope at that point.

    A CTE is in scope after its own body ends, inside the scope that holds
    its WITH clause: later CTEs of the same WITH and the main query.
    """
    k = list(keys)
    r = refs.select(*k, F.col("pos").alias("ref_pos"), F.col("ref_key").alias("cte_name"))
    j = r.join(ctes, [*k, "cte_name"])
    inside = ((F.col("with_open") < F.col("ref_pos"))
              & (F.col("with_close").isNull() | (F.col("ref_pos") < F.col("with_close"))))
    return (j.where(F.col("body_close").isNotNull() & (F.col("body_close") < F.col("ref_pos")) & inside)
            .select(*k, F.col("ref_pos").alias("pos")).distinct())
