"""Products guessed from listing titles."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from channelmix.operators import titles
from channelmix.operators.products import product_lookup
from channelmix.plans import queries
from tests.conftest import data_root

LISTINGS = "asin string, product_name string"
KNOWN = "asin string, sku string, brand string, product_group string"


def _guess(listings, known):
    """A plain version: count the other SKUs of each clue, one listing at a time."""

    def clues(title):
        words = [w for w in re.split(r"[\W_]+", title.lower()) if w]
        return {*words, *[f"{a} {b}" for a, b in zip(words, words[1:])], ""}

    found = {}
    for asin, title in listings:
        if title and title.strip():
            found.setdefault(asin, set()).update(clues(title))
    result = {}
    for asin, own in found.items():
        guess = []
        for column in (1, 2):
            rated = []
            for clue in own:
                others = {known[a][0]: known[a][column] for a, c in found.items() if clue in c and a in known}
                if asin in known:
                    others.pop(known[asin][0], None)
                for value, n in Counter(others.values()).items():
                    rated.append((clue != "", n / (len(others) + 1), n, value))
            guess.append(max(rated)[3] if rated else None)
        result[asin] = (asin in known, *guess)
    return result


def _found(guesses):
    return {r.asin: (r.known, r.brand, r.product_group) for r in guesses.collect()}


def test_guesses_equal_a_plain_count_and_ignore_the_own_product(spark):
    # Made-up titles; B3 and B4 sell one SKU, B7 has two titles, B8 and B9 have none.
    listings = [
        ("B1", "Oakline Slim Kettle"), ("B2", "Oakline Steel Pan"), ("B3", "Fernway Kettle – Größe XL"), ("B4", "Fernway Kettle"),
        ("B5", "FERNWAY steel pan"), ("B6", "Oakline kettle"), ("B7", "Fernway lid"), ("B7", "Slim pan"), ("B8", None), ("B9", "  "),
        ("B10", "!!"), ("B1", "Oakline Slim Kettle"), ("B11", "slim " * 5000 + "pan"),
    ]
    known = {
        "B1": ("S1", "Oakline", "Kettles"), "B2": ("S2", "Oakline", "Pans"), "B3": ("S3", "Fernway", "Kettles"),
        "B4": ("S3", "Fernway", "Kettles"), "B5": ("S5", "Fernway", "Pans"),
    }
    table = lambda k: spark.createDataFrame([(a, *v) for a, v in k.items()], KNOWN)
    rows = spark.createDataFrame(listings, LISTINGS)
    found = _found(titles.guess_products(rows, table(known)))
    assert found == _guess(listings, known)
    assert found["B6"] == (False, "Oakline", "Kettles")
    changed = dict(known, B3=("S3", "Other", "Else"), B4=("S3", "Other", "Else"))
    after = _found(titles.guess_products(rows, table(changed)))
    assert after["B3"] == found["B3"] and after["B4"] == found["B4"]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], KNOWN)
    one = spark.createDataFrame([("B1", "S1", "Oakline", "Kettles")], KNOWN)
    rows = spark.createDataFrame([("B1", "Kettle"), ("B2", "Lamp")], LISTINGS)
    assert _found(titles.guess_products(rows, none)) == {"B1": (False, None, None), "B2": (False, None, None)}
    assert _found(titles.guess_products(rows, one)) == {"B1": (True, None, None), "B2": (False, "Oakline", "Kettles")}
    assert titles.guess_products(rows.limit(0), one).count() == 0


def test_a_listing_is_known_by_one_sku_with_a_complete_product(spark):
    sheet = spark.createDataFrame(
        [("B1", "S1", 1), ("B1", "S1", 2), ("B2", "S1", 3), ("B2", "S2", 4), ("B3", None, 5), ("B3", "S2", 6), ("B4", "S3", 7), ("B5", None, 8)],
        "asin string, sku string, row_no bigint",
    )
    products = spark.createDataFrame(
        [("S1", "Oakline", "Pans", 1), ("S2", "Fernway", "Lids", 2), ("S3", None, "Lids", 3)],
        "sku string, brand string, product_group string, row_no bigint",
    )
    assert {r.asin: r.sku for r in titles.known_listings(sheet, product_lookup(products)).collect()} == {"B1": "S1", "B3": "S2"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_listings_are_guessed_right(spark, folder):
    path = os.path.join(data_root(), folder)
    read = lambda name: spark.read.parquet(f"{path}/{name}.parquet")
    known = titles.known_listings(read("asin_sku_map"), product_lookup(read("sku_products")))
    guesses = queries.listing_products(spark, path)
    assert titles.guess_accuracy(guesses, known).first().both_right >= 0.95
    clean = queries.parse_orders(spark, path)
    named = read("order_lines").where(F.trim("product_name") != "").select("asin").distinct()
    assert guesses.count() == named.count()
    at_stake = clean.join(guesses.where("not known"), "asin").agg(F.sum("qty")).first()[0]
    assert queries.recoverable_sales(spark, path).agg(F.sum("units")).first()[0] == at_stake
    assert guesses.where("not known").agg(F.sum("units")).first()[0] == at_stake
