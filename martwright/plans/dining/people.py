"""Entity resolution for customer records, tolerating misspelt names and changed contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.parsing import null_if_in
from martwright.functions.text import fold
from martwright.operators.graph import build_edges_by_shared_key, with_component_ids
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.matching import with_deletion_variants
from martwright.operators.numbering import number_rows
from martwright.plans.dining import cleaning, schema
from martwright.plans.dining.entities import CUSTOMER_IDENTITY
from martwright.plans.dining.networks import CONTACT_KEY, normalize_contacts
from martwright.sources.scratch import materialize

# In shorter words, a one-letter difference indicates a different name (Jan, Jon), not a typo.
MIN_TYPO_WORD_LENGTH = 5
# A word is an established name, not a typo of a similar word, if its count of distinct full names
# reaches both thresholds: a minimum above household size, and a share of the other word's count.
ESTABLISHED_NAMES, ESTABLISHED_SHARE = 5, 0.05
# Placeholders that staff enter for a missing name, lowercased and without punctuation.
PLACEHOLDER_NAMES = ("na", "unknown", "guest")

_ENCLOSED_NOTE = r'"[^"]*"|\([^()]*\)|\[[^\[\]]*\]'


def link_people(raw_visits: DataFrame, new_visit_calls: DataFrame) -> DataFrame:
    """Assign a `person_id` to each distinct (name, phone, email) record in both sources.

    Two records match if they share a phone or an email and their names are equal, ignoring case,
    accents, punctuation, word order and one typo. Matches are transitive, which tracks a person
    across contact changes. A shared contact alone is not a match, so household members and guests
    using a front-desk phone stay separate. A nameless record is assigned to a person if its
    contacts match exactly one. `person_id` is the lowest `record_id` of the person's named records.

    Similar names such as Maria and Mario are treated as different people if each has a contact
    that no other name uses, or if both words are established names in the data.
    """
    records = _get_distinct_customer_records(raw_visits, new_visit_calls)
    normalized = records.withColumn("name", _normalize_name(F.col("cust_name")))
    contacts = normalize_contacts(
        normalized.select("record_id", "name", "cust_phone", "cust_email")
    )
    contacts = contacts.filter(F.col("contact") != cleaning.NOT_AVAILABLE.lower())
    contacts = materialize(contacts)
    named_contacts = contacts.dropna(subset=["name"])

    exact_edges = build_edges_by_shared_key(
        named_contacts, "record_id", [*CONTACT_KEY, "name"]
    )
    edges = exact_edges.union(_build_typo_links(named_contacts))
    people = materialize(with_component_ids(records, "record_id", edges, "person_id"))

    nameless_matches = _match_nameless_records(
        contacts, named_contacts.join(people, "record_id")
    )
    return people.join(nameless_matches, "record_id", "left").select(
        *records.columns, F.coalesce("holder_id", "person_id").alias("person_id")
    )


def _get_distinct_customer_records(
    raw_visits: DataFrame, new_visit_calls: DataFrame
) -> DataFrame:
    """Deduplicate each source's customers by exact spelling and number them by first appearance."""
    visit_customers = raw_visits.select(
        F.lit(schema.RAW_VISITS.name).alias("source"),
        F.col("line_no").alias("position"),
        *cleaning.named(cleaning.customer_identity_columns()),
    )
    call_customers = new_visit_calls.select(
        F.lit(schema.NEW_VISIT_CALLS.name).alias("source"),
        F.col("call_no").alias("position"),
        *(cleaning.clean_optional_text(name).alias(name) for name in CUSTOMER_IDENTITY),
    )
    mentions = union_all([visit_customers, call_customers]).dropna(
        how="all", subset=CUSTOMER_IDENTITY
    )
    distinct_records = mentions.groupBy("source", *CUSTOMER_IDENTITY).agg(
        F.min("position").alias("first_position"), F.count("*").alias("mentions")
    )
    is_from_call = F.col("source") == schema.NEW_VISIT_CALLS.name
    return number_rows(
        distinct_records, [is_from_call, "first_position"], "record_id"
    ).rows


def _normalize_name(name: Column) -> Column:
    """Normalize a name's case, accents and punctuation and sort its words. Placeholders become null.

    Quoted or bracketed text is dropped as a note or nickname, unless the name has no other words.
    """

    def sort_words(text: Column) -> Column:
        words = F.regexp_extract_all(
            F.translate(text, "'’./", ""), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.nullif(F.array_join(F.sort_array(words), " "), F.lit(""))

    def clean_name(text: Column) -> Column:
        cleaned = F.coalesce(
            sort_words(F.regexp_replace(text, _ENCLOSED_NOTE, " ")), sort_words(text)
        )
        return null_if_in(cleaned, *PLACEHOLDER_NAMES)

    return F.transform(F.array(fold(name)), clean_name)[0]


def _build_typo_links(named_contacts: DataFrame) -> DataFrame:
    """Link names that share a contact and differ by one deleted, inserted or substituted letter.

    Candidates are found by joining on single-deletion variants. Each name links only to its most
    frequent candidate, so a typo that resembles two people's names cannot merge them.
    """
    words = _get_word_variants(named_contacts)
    long_enough = F.length("word") >= MIN_TYPO_WORD_LENGTH
    variants = materialize(
        with_deletion_variants(words.filter(long_enough), "word", 1).union(
            with_deletion_variants(words.filter(~long_enough), "word", 0)
        )
    )
    join_keys = ["context", "remainder"]
    most_frequent = F.max(
        F.struct("uses", "has_own_contact", "seen", "word", "record_id")
    ).alias("usual")
    groups = variants.groupBy(*join_keys).agg(
        most_frequent, F.count("*").alias("spellings")
    )
    candidates = lookup_join(
        variants,
        groups.filter("spellings > 1"),
        join_keys,
        "inner",
        spread_by="record_id",
    )
    typos = candidates.filter(f"""word != usual.word
        AND NOT (has_own_contact AND usual.has_own_contact)
        AND uses < greatest({ESTABLISHED_NAMES}, {ESTABLISHED_SHARE} * usual.uses)""")
    with_best_match = typos.withColumn(
        "best", F.max("usual").over(Window.partitionBy("record_id"))
    )
    return with_best_match.filter("usual.word = best.word").select(
        "record_id", "usual.record_id"
    )


def _get_word_variants(named_contacts: DataFrame) -> DataFrame:
    """Explode names into one row per word, for contacts shared by multiple names.

    `context` hashes the contact and the name's other words. Across the whole dataset, `uses` counts
    the distinct full names containing the word and `seen` counts its contact rows.
    """
    contacts = named_contacts.groupBy(*CONTACT_KEY).agg(
        F.expr("min(name) != max(name) AS is_shared")
    )
    flagged = lookup_join(
        named_contacts, contacts, CONTACT_KEY, "inner", spread_by="record_id"
    )
    has_own_contact = F.bool_or(~F.col("is_shared")).over(
        Window.partitionBy("record_id")
    )
    spellings = (
        flagged.withColumn("has_own_contact", has_own_contact)
        .filter("is_shared")
        .groupBy(*CONTACT_KEY, "name")
        .agg(
            F.min("record_id").alias("record_id"),
            F.bool_or("has_own_contact").alias("has_own_contact"),
        )
    )
    word_hash_sum = F.expr(
        "aggregate(split(name, ' '), 0L, (total, word) -> total + hash(word))"
    )
    exploded_word = F.explode(F.split("name", " ")).alias("word")
    words = spellings.withColumn("all_words", word_hash_sum).select("*", exploded_word)
    context = F.xxhash64(*CONTACT_KEY, F.expr("all_words - hash(word)")).alias(
        "context"
    )
    words = materialize(words.select("record_id", "has_own_contact", "word", context))
    by_word = (
        named_contacts.groupBy("name")
        .count()
        .select("count", exploded_word)
        .groupBy("word")
    )
    word_counts = materialize(
        by_word.agg(F.count("*").alias("uses"), F.sum("count").alias("seen"))
    )
    return materialize(lookup_join(words, word_counts, ["word"], spread_by="record_id"))


def _match_nameless_records(
    contacts: DataFrame, person_contacts: DataFrame
) -> DataFrame:
    """Return the `holder_id` for each nameless record whose contacts match exactly one person."""
    id_range_by_contact = person_contacts.groupBy(*CONTACT_KEY).agg(
        F.min("person_id").alias("lowest"), F.max("person_id").alias("highest")
    )
    matches = lookup_join(
        contacts.filter("name IS NULL"), id_range_by_contact, CONTACT_KEY, "inner"
    )
    id_range_by_record = matches.groupBy("record_id").agg(
        F.min("lowest").alias("holder_id"), F.max("highest").alias("highest")
    )
    return id_range_by_record.filter("holder_id = highest").drop("highest")
