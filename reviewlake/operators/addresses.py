"""Different spellings of one restaurant address.

Spellings of one street text in one postal area belong together. So do street
texts whose words match one by one, where long words may differ by a few typing
errors. House numbers and short words must be equal, so only texts that share all
of these are compared, and of those only texts whose first long words have a
common form after leaving out a few letters, as two words so alike always do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.components import connected_components
from reviewlake.operators.sites import addressed_restaurants
from reviewlake.session import stored

LONG_WORD = r"\A[^\p{Nd}]{5,}\z"


def shortened(word: Column, letters: int) -> Column:
    """The word with up to so many letters left out, in all ways."""
    forms = F.array(word)
    for _ in range(letters):
        fewer = F.transform(forms, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
            lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))),
        ))
        forms = F.array_distinct(F.concat(forms, F.flatten(fewer)))
    return forms


def alike(a: Column, b: Column, edits: int) -> Column:
    """Whether two words are equal, or both long and at most so many letters apart."""
    return (a == b) | (a.rlike(LONG_WORD) & b.rlike(LONG_WORD) & (F.levenshtein(a, b) <= edits))


def linked_streets(streets: DataFrame, edits: int) -> DataFrame:
    """(a, b): first addresses of street texts that are written alike; ``streets`` is (state, area, street, first)."""
    words = F.split("street", " ")
    fixed = F.transform(words, lambda w: F.when(w.rlike(LONG_WORD), F.lit("*")).otherwise(w))
    first_long = F.get(F.filter(words, lambda w: w.rlike(LONG_WORD)), F.lit(0))
    rows = streets.select("state", "area", "first", words.alias("words"), fixed.alias("fixed"), first_long.alias("long"))
    rows = rows.filter("long is not null").withColumn("form", F.explode(shortened(F.col("long"), edits)))
    key = ["state", "area", "fixed", "form"]
    one, other = (rows.select(*key, F.col("first").alias(n), F.col("words").alias(f"words_{n}")) for n in "ab")
    same = F.forall(F.zip_with("words_a", "words_b", lambda a, b: alike(a, b, edits)), lambda m: m)
    return one.join(other, key).filter((F.col("a") < F.col("b")) & same).select("a", "b").distinct()


def storefront_aliases(b: DataFrame, max_edits: int = 1) -> DataFrame:
    """Every restaurant address with the smallest spelling of its place, and how many restaurants the place has had."""
    street = F.trim(F.regexp_replace(F.lower("address"), r"[^\p{L}\p{Nd}]+", " "))
    area = F.substring("postal_code", 1, 5)
    sites = addressed_restaurants(b).groupBy("full_address", "state", area.alias("area"), street.alias("street")).agg(
        F.count(F.lit(1)).alias("restaurants"), F.count_if(F.col("is_open") == 0).alias("closed")
    )
    sites = stored(sites, "restaurant_addresses")
    usable = sites.filter("trim(area) != '' and street != ''")
    streets = stored(usable.groupBy("state", "area", "street").agg(F.min("full_address").alias("first")), "street_texts")
    spelled = usable.join(streets, ["state", "area", "street"]).select(F.col("first").alias("a"), F.col("full_address").alias("b"))
    places = connected_components(spelled.filter("a != b").unionByName(linked_streets(streets, max_edits)))
    each = sites.groupBy("full_address").agg(F.sum("restaurants").alias("restaurants"), F.sum("closed").alias("closed"))
    each = each.join(places.withColumnsRenamed({"node": "full_address", "component": "place"}), "full_address", "left")
    each = each.withColumn("place", F.coalesce("place", "full_address"))
    totals = each.groupBy("place").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("restaurants").alias("restaurants"), F.sum("closed").alias("closed_restaurants")
    )
    return each.select("full_address", "place").join(totals, "place").select(
        "full_address", "place", "spellings", "restaurants", "closed_restaurants"
    )
