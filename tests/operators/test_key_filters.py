from pyspark.sql import functions as F

from bankloom.operators.key_filters import KeyFilter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    predicate = KeyFilter.of(spark.range(0, 20_000, 10), "id").passes(F.col("id"))
    matched_ids = {row.id for row in spark.range(20_000).filter(predicate).collect()}
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2_400
