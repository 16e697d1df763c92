from beanline.plans import penguins
from beanline.sources.tables import PENGUIN_SCHEMA

# Made-up survey rows: a repeated record, NULL measurements, a '.' sex placeholder.
ROWS = [
    ("Adelie", "Torgersen", 39.1, 18.7, 181, 3750, "male", 2007),
    ("Adelie", "Torgersen", 39.1, 18.7, 181, 3750, "male", 2007),
    ("Adelie", "Biscoe", None, None, None, None, None, 2008),
    ("Adelie", "Dream", 40.0, None, 190, 3900, "female", 2008),
    ("Gentoo", "Biscoe", 47.5, 15.0, 215, 5200, "female", 2008),
    ("Gentoo", "Biscoe", 49.0, 16.0, 230, 5800, "male", 2009),
    ("Chinstrap", "Dream", 46.0, 17.5, 195, None, ".", 2008),
    ("Chinstrap", "Dream", 50.0, 19.0, 205, 4000, "male", 2009),
]


def survey(spark):
    return spark.createDataFrame(ROWS, PENGUIN_SCHEMA)


def test_filters_keep_repeats(spark):
    assert penguins.adelie(survey(spark)).count() == 4
    assert penguins.adelie_on_torgersen(survey(spark)).count() == 2


def test_projections_and_selectors(spark):
    assert penguins.drop_matching(survey(spark)).columns == [
        "species", "island", "bill_depth_mm", "flipper_length_mm", "body_mass_g", "sex", "year",
        "bill_length_cm", "continent"]
    assert penguins.island_and_numeric(survey(spark)).columns == [
        "island", "bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g", "year"]
    derived = penguins.with_bill_cm_and_continent(survey(spark)).collect()
    assert derived[0].bill_length_cm == 3.91 and derived[0].continent == "Antarctica"
    assert derived[2].bill_length_cm is None
    assert penguins.bill_in_cm(survey(spark)).columns[-1] == "bill_length_cm"


def test_sort_positions(spark):
    asc = penguins.by_flipper(survey(spark)).orderBy("position").collect()
    assert [r.flipper_length_mm for r in asc] == [181, 181, 190, 195, 205, 215, 230, None]
    desc = penguins.by_flipper(survey(spark), descending=True).orderBy("position").collect()
    assert [r.flipper_length_mm for r in desc] == [230, 215, 205, 195, 190, 181, 181, None]
    assert [r.position for r in desc] == list(range(1, 9))


def test_aggregates(spark):
    assert penguins.mean_flipper(survey(spark)).first()[0] == sum([181, 181, 190, 215, 230, 195, 205]) / 7
    agg = penguins.flipper_mean_and_bill_depth_max(survey(spark)).first()
    assert agg.max_bill_depth_mm == 19.0
    groups = {(r.species, r.island): r for r in penguins.bill_and_flipper_by_group(survey(spark)).collect()}
    assert groups[("Adelie", "Biscoe")].mean_bill_length_mm is None
    assert groups[("Adelie", "Torgersen")].max_flipper_length_mm == 181
    assert sorted(r.species for r in penguins.species(survey(spark)).collect()) == ["Adelie", "Chinstrap", "Gentoo"]
    assert penguins.species_and_island(survey(spark)).count() == 5


def test_chained_questions(spark):
    female = {r.island: r.max_body_mass_g for r in penguins.max_female_mass_2008(survey(spark)).collect()}
    assert female == {"Dream": 3900, "Biscoe": 5200}
    male = [tuple(r) for r in penguins.max_male_mass_by_year(survey(spark)).orderBy("position").collect()]
    assert male == [(1, "Torgersen", 2007, 3750), (2, "Dream", 2009, 4000), (3, "Biscoe", 2009, 5800)]


def test_head_rows_come_from_the_input(spark):
    from collections import Counter

    rows = [tuple(r) for r in penguins.head(survey(spark)).collect()]
    assert len(rows) == 5
    available = Counter(ROWS)
    for row, n in Counter(rows).items():
        assert n <= available[row]
    few = spark.createDataFrame(ROWS[:3], PENGUIN_SCHEMA)
    assert penguins.head(few).count() == 3
