"""Evaluate the models against simple baselines on held-out rows. All personal data is synthetic."""

import csv
import io
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions.text import MISSING_MARKERS
from lakestage.learning import metrics
from lakestage.learning.counties import CountyModel
from lakestage.learning.duplicates import (
    generate_candidate_pairs,
    find_duplicates,
    flag_grouped_pairs,
)
from lakestage.learning.headers import ColumnMatcher
from lakestage.learning.pairs import PairModel
from lakestage.learning.profiles import ClientProfiles
from lakestage.learning.reactions import ReactionModel
from lakestage.plans import learning
from lakestage.sources.tables import read_table
from tests.support import to_multiset, doses, table, make_uploads


@pytest.fixture(scope="module")
def records(tables_dir):
    pdf = pd.read_parquet(f"{tables_dir}/immunizations.parquet")
    return pdf.assign(held_out=pdf.received_at >= "2024-07-01")


def compute_rank_auc(labels, scores):
    labels = pd.Series(list(labels), dtype=bool)
    ranks = pd.Series(list(scores)).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def copy_tables_with_change(spark, tables_dir, folder, target_table, transform):
    """Copy the model input tables to ``folder``, applying ``transform`` to ``target_table``."""
    for name in ("immunizations", "reviewed_pairs"):
        df = read_table(spark, tables_dir, name)
        (transform(df) if name == target_table else df).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_auc_counts_ties_as_half(spark):
    rng = random.Random(9)
    scores = rng.choices([0.0, 0.3, 0.6, 1.0], k=300)
    rows = [(rng.random() < score, score) for score in scores]
    scored = table(spark, "label boolean, probability double", [*rows, (None, 0.5)])
    assert metrics.area_under_roc(scored, "label") == pytest.approx(
        compute_rank_auc(*zip(*rows))
    )
    assert metrics.area_under_roc(scored.where("label"), "label") is None


def test_county_model_beats_zip_code_mode_baseline(spark, tables_dir, records):
    labeled = records[
        records.county.notna() & ~records.county.isin(["", *MISSING_MARKERS])
    ]
    training = labeled[~labeled.held_out]
    held_out = labeled[labeled.held_out]
    mode_by_zip = training.groupby("zip_code").county.agg(
        lambda names: names.mode().min()
    )
    baseline = held_out.zip_code.map(mode_by_zip).fillna(training.county.mode().min())
    imputed = learning.impute_county(spark, tables_dir).toPandas()
    eval_set = imputed[imputed.held_out & imputed.county.notna()]
    assert len(imputed) == len(records)
    assert (eval_set.county == eval_set.predicted_county).mean() > (
        baseline == held_out.county
    ).mean()
    assert set(imputed.predicted_county) <= set(training.county)
    assert imputed.filled_county.equals(imputed.county.fillna(imputed.predicted_county))


def test_county_model_uses_city_for_placeholder_zip_codes(spark):
    train_rows = [("00000", "East", "E")] * 5 + [("00000", "West", "W")] * 6
    train_rows += [("02134", None, "E")] * 4
    fields = ("zip_code", "city", "county")
    model = CountyModel(doses(spark, *[dict(zip(fields, row)) for row in train_rows]))
    test_rows = [
        ("00000", " east", "N/A"),
        ("00000", "West", None),
        ("2134", "New", "W"),
    ]
    test_rows += [(None, None, "")]
    imputed = model.fill(doses(spark, *[dict(zip(fields, row)) for row in test_rows]))
    assert to_multiset(
        imputed.select("city", "predicted_county", "filled_county")
    ) == to_multiset(
        [(" east", "E", "E"), ("West", "W", "W"), ("New", "E", "W"), (None, "E", "E")]
    )


def test_reaction_model_beats_per_vaccine_rate_baseline(spark, tables_dir, records):
    reacted = records.reaction.str.match(r"(?i) *(mild|moderate|severe)", na=False)
    rates = reacted[~records.held_out].groupby(records.vaccine_name).mean()
    baseline_scores = records.vaccine_name.map(rates).fillna(
        reacted[~records.held_out].mean()
    )
    baseline_auc = compute_rank_auc(
        reacted[records.held_out], baseline_scores[records.held_out]
    )
    scored = learning.predict_reaction(spark, tables_dir).toPandas()
    held_out = scored[scored.held_out]
    assert (len(scored), scored.reacted.sum()) == (len(records), reacted.sum())
    assert scored.probability.between(0, 1).all()
    assert compute_rank_auc(held_out.reacted, held_out.probability) > baseline_auc


def test_single_class_training_falls_back_to_base_rate(spark):
    scored = ReactionModel(doses(spark, {}, {}, {})).score(
        doses(spark, {"client_age": "6 mo"})
    )
    assert scored.first().probability == pytest.approx(0.125)


@pytest.mark.parametrize(
    ("plan", "name", "label", "spoiled", "prediction"),
    [
        (
            learning.impute_county,
            "immunizations",
            "county",
            "Elsewhere",
            "predicted_county",
        ),
        (
            learning.predict_reaction,
            "immunizations",
            "reaction",
            "Severe",
            "probability",
        ),
        (
            learning.score_client_pairs,
            "reviewed_pairs",
            "same_person",
            True,
            "probability",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tables_dir, tmp_path, plan, name, label, spoiled, prediction
):
    is_held_out = {
        "immunizations": "received_at >= '2024-07-01'",
        "reviewed_pairs": "queued_at >= '2024-10-01'",
    }[name]

    def corrupt_labels(df):
        return df.withColumn(
            label, F.when(F.expr(is_held_out), spoiled).otherwise(F.col(label))
        )

    def collect_predictions(folder):
        return sorted(
            value for (value,) in plan(spark, folder).select(prediction).collect()
        )

    corrupted_dir = copy_tables_with_change(
        spark, tables_dir, tmp_path, name, corrupt_labels
    )
    assert collect_predictions(corrupted_dir) == pytest.approx(
        collect_predictions(tables_dir)
    )


def test_pair_scores_do_not_depend_on_client_ids(spark, tables_dir, tmp_path):
    for name in ("immunizations", "reviewed_pairs"):
        df = read_table(spark, tables_dir, name)
        negated_ids = {
            key: -F.col(key) for key in df.columns if key.startswith("client_id")
        }
        df.withColumns(negated_ids).write.parquet(f"{tmp_path}/{name}.parquet")
    original = to_multiset(learning.score_client_pairs(spark, tables_dir))
    assert to_multiset(learning.score_client_pairs(spark, str(tmp_path))) == original


class TestPairs:
    PERSON = {
        "client_first_name": "Marisol",
        "client_last_name": "Quenneth",
        "client_birth_date": "2011-04-05",
        "client_gender": "F",
        "mother_maiden_name": "Obrador",
    }
    VARIANTS = {
        1: {"client_ssn": "900-00-0001"},
        2: {"client_first_name": "MAIRSOL", "client_birth_date": "04/05/2011"},
        3: {
            "client_last_name": "Tal",
            "client_alias_last_name": "Quénneth",
            "street_name": "Oak",
        },
        4: {"client_first_name": "Beatrix", "client_ssn": "900-00-4567"},
        5: {"client_first_name": None},
    }

    @pytest.fixture(scope="class")
    @staticmethod
    def queue(spark, tables_dir):
        pairs = read_table(spark, tables_dir, "reviewed_pairs")
        return pairs.withColumn("held_out", F.expr("queued_at >= '2024-10-01'"))

    @classmethod
    def hard_cases(cls):
        """Build duplicate pairs that share only one blocking key, with IDs ``n`` and ``n + 1``."""
        records = []
        for first_id, name, name_count in (
            (1000, "Ottilie", 301),
            (10_000, "Barnabas", 5000),
        ):
            for n in range(name_count):
                base_record = {
                    "client_id": first_id + n,
                    "client_first_name": name,
                    "client_last_name": f"{name[0]}{n * 7919:x}son",
                    "client_birth_date": str(
                        date(1930, 1, 1) + timedelta(days=3 * max(n, 1))
                    ),
                    "street_number": str(first_id + n),
                    "zip_code": str(20_000 + first_id + n),
                }
                # The first two records are duplicates with a new address and surname and SSN typos.
                duplicate_fields = {
                    "client_last_name": ("Hallorand", "Hallorant")[n % 2],
                    "client_ssn": f"90{n}-71-{name_count:04}",
                    "client_gender": "F",
                }
                records.append(base_record | duplicate_fields if n < 2 else base_record)

        fields = (
            "client_id",
            "client_first_name",
            "client_last_name",
            "client_birth_date",
        )
        shared_ssn_clients = [
            (20, "Ivo", "Brandt", "1950-01-02"),
            (21, "Katharina", "Wexcombe", "1984-09-10"),
            (22, "Katharyna", "Wexcomb", "1984-09-10"),
            (23, "Zed", "Okafor", "2001-11-12"),
        ]
        for client in shared_ssn_clients:
            shared_fields = {"client_ssn": "900-55-1234", "client_gender": "F"}
            records.append(
                {**dict(zip(fields, client)), **shared_fields, "street_name": client[2]}
            )

        relocated = {
            "client_birth_date": "1971-06-07",
            "client_gender": "M",
            "zip_code": None,
        }
        for month, street in enumerate(["Alder", "Middle", "Yew"], 1):
            update = {"street_name": street, "received_at": datetime(2024, month, 1)}
            records.append(
                {**relocated, **update, "client_id": 30, "client_first_name": "Evander"}
            )
        name_typos = {"client_first_name": "Evandor", "client_last_name": "Ruis"}
        records.append(
            {**relocated, **name_typos, "client_id": 31, "street_name": "Middle"}
        )
        return records

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark, tables_dir, queue):
        variants = [
            {**cls.PERSON, **fields, "client_id": n}
            for n, fields in cls.VARIANTS.items()
        ]
        synthetic_doses = doses(spark, *variants, *cls.hard_cases())
        all_doses = read_table(spark, tables_dir, "immunizations").union(
            synthetic_doses
        )
        return PairModel(all_doses, queue.where("NOT held_out"))

    @pytest.fixture(scope="class")
    @staticmethod
    def duplicates(model):
        return find_duplicates(model).cache()

    def test_auc_is_comparable_to_shared_field_count_baseline(
        self, model, queue, records
    ):
        fields = [
            "client_first_name",
            "client_last_name",
            "client_birth_date",
            "client_ssn",
        ]
        melted = records.melt("client_id", fields).dropna()
        values_by_client = defaultdict(set)
        for client, field, value in melted[
            ~melted.value.isin(["", *MISSING_MARKERS])
        ].values:
            values_by_client[client].add((field, value))
        eval_set = model.score(
            queue.where("held_out AND same_person IS NOT NULL")
        ).toPandas()
        shared_field_counts = [
            len({field for field, _ in values_by_client[a] & values_by_client[b]})
            for a, b in zip(eval_set.client_id_a, eval_set.client_id_b)
        ]
        auc = compute_rank_auc(eval_set.same_person, eval_set.probability)
        assert auc > max(
            0.93, compute_rank_auc(eval_set.same_person, shared_field_counts) - 0.02
        )

    def test_scores_are_symmetric(self, spark, model, queue):
        pairs = queue.select("review_id", "client_id_a", "client_id_b")
        unknown_id_pairs = table(
            spark, "n bigint, a bigint, b bigint", [(-1, 1, -5), (-2, -5, -6)]
        )
        pairs = pairs.union(unknown_id_pairs)
        swapped = pairs.toDF("review_id", "client_id_b", "client_id_a")
        scores = to_multiset(model.score(pairs).select("review_id", "probability"))
        assert scores == to_multiset(
            model.score(swapped).select("review_id", "probability")
        )
        assert all(0 <= probability <= 1 for _, probability in scores)

    def test_finds_duplicates_without_merging_twin_siblings(self, duplicates, queue):
        person_ids = dict(
            duplicates.where("client_id <= 5")
            .select("client_id", "person_id")
            .collect()
        )
        assert [person_ids.get(client, client) for client in (1, 2, 3, 4)] == [
            1,
            1,
            1,
            4,
        ]
        eval_set = flag_grouped_pairs(queue.where("held_out"), duplicates)
        assert (
            min(metrics.precision_and_recall(eval_set, "same_person", "grouped")) > 0.85
        )

    @pytest.mark.parametrize(
        "first_id",
        [1000, 10_000, 21, 30],
        ids=["301-bearers", "5000-bearers", "between-strangers", "middle-address"],
    )
    def test_finds_duplicates_regardless_of_block_or_profile_size(
        self, duplicates, first_id
    ):
        group = duplicates.where(F.col("person_id") == first_id).select("client_id")
        assert to_multiset(group) == to_multiset([(first_id,), (first_id + 1,)])

    def test_blocking_covers_all_cross_join_matches(self, model):
        observations = model.profiles.sightings.where("get(born, 0) LIKE '201%'")
        birth_cohort = (
            model.profiles.clients.join(observations).select("profile").distinct()
        )
        all_pairs = birth_cohort.toDF("profile_a").crossJoin(
            birth_cohort.toDF("profile_b")
        )
        scored = model.score_profiles(all_pairs.where("profile_a.id < profile_b.id"))
        id_cols = ("profile_a.id", "profile_b.id")
        matches = to_multiset(
            row[:2]
            for row in scored.select(*id_cols, "probability").collect()
            if row[2] > 0.5
        )
        assert matches.total() > 10
        assert matches <= to_multiset(
            generate_candidate_pairs(model.profiles).select(*id_cols)
        )

    @pytest.mark.usefixtures("as_on_large_data")
    def test_profiles_are_deduplicated_and_tile_size_does_not_affect_pairs(self, spark):
        clients = [
            {**self.PERSON, "client_id": n, "street_number": str(n % 12)}
            for n in range(300)
        ]
        profiles = ClientProfiles(doses(spark, *clients))
        ids = sorted({row.profile.id for row in profiles.clients.table.collect()})
        assert len(ids) == 12
        for tile_size in (3, 500):
            pairs = generate_candidate_pairs(profiles, tile_size).select(
                "profile_a.id", "profile_b.id"
            )
            assert to_multiset(pairs) == to_multiset(
                [*combinations(ids, 2), *zip(ids, ids)]
            )


def test_column_matcher_identifies_columns_with_blank_headers(
    spark, tables_dir, records
):
    masked = [
        "client_id",
        "client_last_name",
        "city",
        "zip_code",
        "lot_number",
        "status",
    ]
    masked += [
        "client_birth_date",
        "vaccination_date",
        "client_ssn",
        "client_first_name",
    ]
    schema_cols = registry.UPLOAD_COLUMNS[:-1]
    upload = (
        records[records.held_out]
        .head(60)[list(schema_cols)]
        .drop(columns=["race_4", "county"])
    )
    upload = upload.assign(payer="Public purse #1", unused="")
    header = ["" if name in (*masked, "unused") else name for name in upload.columns]
    buffer = io.StringIO()
    upload.to_csv(
        buffer, header=header, index=False, float_format="%.0f", quoting=csv.QUOTE_ALL
    )

    training = read_table(spark, tables_dir, "immunizations").where(
        "received_at < '2024-07-01'"
    )
    matches = ColumnMatcher(training, schema_cols).match(
        make_uploads(spark, {"a.csv": buffer.getvalue()})
    )
    actual = {
        upload.columns[row.position]: row.matched_column for row in matches.collect()
    }
    assert actual == {**{name: name for name in masked}, "payer": None, "unused": None}


def test_column_matcher_counts_records_with_extra_fields(spark):
    matcher = ColumnMatcher(doses(spark, {}, {}), ["client_id", "city"])
    uploads = make_uploads(
        spark, {"a.csv": "client_id,Town\n1,Springs\n2,Springs,overlong\n"}
    )
    assert to_multiset(
        matcher.match(uploads).select("matched_column", "filled")
    ) == to_multiset([("city", 2)])
