"""Passenger profile and classifier, and the image manifest."""

from __future__ import annotations

from tessella.plans import images, passengers

from .oracle import assert_matches


def test_profile_matches_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_matches(passengers.passenger_profile(spark, data_dir), data_dir, passengers.PASSENGER_PROFILE_SQL)


def test_lenient_typing(spark):
    # Made-up passengers with fractions, white space and text that is no number.
    raw = spark.createDataFrame([(1, " 1 ", "3", "A", "male", "0.42", "1", "0", "7.25"), (2, "2", "x", "B", "female", "unknown", None, "28.5", "NaN")],
                                "passenger_id long, Survived string, Pclass string, Name string, Sex string, Age string, SiblingsSpouses string, ParentsChildren string, Fare string")
    first, second = passengers.type_passengers(raw).orderBy("passenger_id").collect()
    assert (first.survived, first.pclass, first.age, first.fare, first.young) == (True, 3, 0, 7.25, True)
    assert (second.survived, second.pclass, second.age, second.parents_children, second.fare, second.young) == (None, None, None, 28, None, False)


def test_classifier_beats_the_majority(spark, sf001):
    rows = passengers.passenger_survival_classifier(spark, sf001).collect()
    right, survivors = sum(r.label == r.prediction for r in rows), sum(r.label for r in rows)
    assert len(rows) > 20 and all(r.prediction == (r.probability >= 0.5) for r in rows)
    assert len(rows) < 100 or right > max(survivors, len(rows) - survivors)


def test_manifest_matches_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        found = images.image_class_manifest(spark, data_dir)
        assert_matches(found.drop("in_training"), data_dir, images.IMAGE_CLASS_MANIFEST_SQL)
        shares = [r.in_training for r in found.collect()]
        assert 0.6 < sum(shares) / len(shares) < 0.95
