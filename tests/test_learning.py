"""Tests for model quality on holdout rows and on synthetic data with known ground truth.

All names, tax IDs and trip purposes in this module are fictitious.
"""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_rows_equal,
    get_reference_rows,
    payment,
    trip,
    write_inputs,
)
from viatica.layers.silver import open_silver
from viatica.learning import queries
from viatica.learning.costs import estimate_costs
from viatica.learning.holdout import MODEL_QUALITY
from viatica.learning.segments import SEGMENT_PROFILES
from viatica.sources.warehouse import Warehouse


def expected_split(trip_id: str) -> str:
    return "test" if trip_id[-1] in "01" else "train"


def group_by_split(df) -> dict[str, list]:
    splits = defaultdict(list)
    for row in df.collect():
        splits[row.row_role].append(row)
    return splits


def normalize_text(text: str) -> str:
    return unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode().lower()


def random_word(rng: random.Random) -> str:
    return "".join(rng.choice("bcdfglmnprstvz") + rng.choice("aeiou") for _ in range(4))


@pytest.fixture
def used_warehouse(warehouse, monkeypatch):
    """Patch `Warehouse.fresh` so that queries write their tables to the test warehouse."""
    monkeypatch.setattr(Warehouse, "fresh", lambda spark: warehouse)
    return warehouse


def read_metrics(warehouse: Warehouse, model: str) -> dict[str, float]:
    return {
        row.metric: row.value
        for row in warehouse.read(MODEL_QUALITY).collect()
        if row.model == model
    }


def test_every_eligible_trip_has_finite_non_negative_cost_estimate(spark, data_dir):
    estimates_df = queries.trip_cost_estimates(spark, data_dir)
    assert all(0 <= row.estimated_cost < math.inf for row in estimates_df.collect())
    assert_rows_equal(
        estimates_df.drop("estimated_cost"),
        [
            (
                t["id_viagem"],
                expected_split(t["id_viagem"]) if t["valor_total"] else "unposted",
                t["valor_total"],
            )
            for t in get_reference_rows("silver_trips", data_dir)
            if t["duracao_dias"] is not None
            and min(t["duracao_dias"], t["valor_total"]) >= 0
        ],
    )


def test_cost_model_halves_median_baseline_error(spark, sample_dir, used_warehouse):
    splits = group_by_split(queries.trip_cost_estimates(spark, sample_dir))
    baseline = median(row.valor_total for row in splits["train"])
    median_error = median(
        abs(row.estimated_cost - float(row.valor_total)) for row in splits["test"]
    )
    assert (
        median_error
        <= median(abs(baseline - row.valor_total) for row in splits["test"]) / 2
    )
    metrics = read_metrics(used_warehouse, "trip_cost")
    assert (metrics["test_rows"], metrics["median_error"]) == (
        len(splits["test"]),
        pytest.approx(median_error, rel=0.02),
    )


def test_cost_model_learns_prices_of_thirty_transport_modes(spark, tmp_path):
    rng, trips, legs = random.Random(1), [], []
    for trip_id in map(str, range(900)):
        modes = rng.choices(range(30), k=rng.randint(1, 3))
        cost = str(sum(100 + 50 * mode for mode in modes))
        trips.append(
            trip(
                trip_id,
                data_inicio="1/1/2025",
                data_fim="2/1/2025",
                valor_passagens=cost,
            )
        )
        legs += (
            {"id_viagem": trip_id, "meio_transporte": f"mode {mode}"} for mode in modes
        )
    silver = open_silver(
        spark, write_inputs(tmp_path, raw_viagem=trips, raw_trecho=legs)
    )
    estimates = estimate_costs(silver.trips, silver.legs, extreme=1).collect()
    assert all(
        abs(row.estimated_cost - float(row.valor_total)) < 5 for row in estimates
    )


def test_holdout_costs_do_not_leak_into_model(spark, small_dir):
    silver = open_silver(spark, small_dir)
    perturbed_df = silver.trips.withColumn(
        "valor_total", expr("valor_total * if(id_viagem RLIKE '[01]$', 50, 1)")
    )
    original_estimates, perturbed_estimates = (
        {
            row.id_viagem: row.estimated_cost
            for row in estimate_costs(trips_df, silver.legs).collect()
        }
        for trips_df in (silver.trips, perturbed_df)
    )
    assert perturbed_estimates == pytest.approx(original_estimates)


def test_every_leg_gets_a_mode_seen_in_training(spark, data_dir):
    predictions_df = queries.leg_mode_prediction(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("predicted_mode"),
        [
            (
                leg["id_viagem"],
                leg["sequencia_trecho"],
                expected_split(leg["id_viagem"]) if mode else "unknown",
                mode,
            )
            for leg in get_reference_rows("silver_legs", data_dir)
            for mode in [leg["meio_transporte"]]
        ],
    )
    training_modes = {
        row.meio_transporte for row in group_by_split(predictions_df)["train"]
    }
    assert {row.predicted_mode for row in predictions_df.collect()} <= training_modes


def test_mode_prediction_beats_majority_baseline_by_ten_points(
    spark, sample_dir, used_warehouse
):
    splits = group_by_split(queries.leg_mode_prediction(spark, sample_dir))
    ((majority_mode, _),) = Counter(
        normalize_text(row.meio_transporte) for row in splits["train"]
    ).most_common(1)
    accuracy = fmean(
        normalize_text(row.meio_transporte) == normalize_text(row.predicted_mode)
        for row in splits["test"]
    )
    assert (
        accuracy
        >= fmean(
            normalize_text(row.meio_transporte) == majority_mode
            for row in splits["test"]
        )
        + 0.1
    )
    assert read_metrics(used_warehouse, "leg_mode")["accuracy"] == pytest.approx(
        accuracy
    )


def test_classifier_learns_forty_transport_modes(spark, tmp_path):
    legs = [
        {
            "id_viagem": str(n),
            "meio_transporte": f"mode {days}",
            "origem_data": "1/1/2025",
            "destino_data": arrival,
        }
        for n in range(10)
        for days in range(40)
        for arrival in [f"{date(2025, 1, 1) + timedelta(days):%d/%m/%Y}"]
    ]
    input_dir = write_inputs(
        tmp_path, raw_viagem=[trip(str(n)) for n in range(10)], raw_trecho=legs
    )
    test_rows = group_by_split(queries.leg_mode_prediction(spark, input_dir))["test"]
    assert len(test_rows) == 80 and all(
        row.predicted_mode == row.meio_transporte for row in test_rows
    )


def test_models_handle_single_trip(spark, tmp_path):
    single_trip = trip(
        "7",
        data_inicio="1/1/2025",
        data_fim="3/1/2025",
        valor_diarias="80",
        motivo="Vistoria",
    )
    legs = [{"id_viagem": "7", "meio_transporte": mode} for mode in ("Barco", None)]
    input_dir = write_inputs(tmp_path, raw_viagem=[single_trip], raw_trecho=legs)
    assert_rows_equal(
        queries.trip_cost_estimates(spark, input_dir).select("estimated_cost"),
        [(80.0,)],
    )
    assert_rows_equal(
        queries.leg_mode_prediction(spark, input_dir).select("predicted_mode"),
        [("Barco",)] * 2,
    )
    assert_rows_equal(
        queries.trip_spending_segments(spark, input_dir).select("segment"), [(0,)]
    )
    assert_rows_equal(
        queries.trip_purpose_topics(spark, input_dir).select(
            "qtd_viagens", "custo_total"
        ),
        [(1, 80)],
    )


def test_segments_cover_eligible_trips_and_group_identical_features(spark, data_dir):
    segments_df = queries.trip_spending_segments(spark, data_dir)
    feature_columns = "valor_diarias", "valor_passagens", "duracao_dias"
    assert_rows_equal(
        segments_df.drop("segment"),
        [
            (
                t["id_viagem"],
                *(math.log1p(max(t[name] or 0, 0)) for name in feature_columns),
            )
            for t in get_reference_rows("silver_trips", data_dir)
            if t["valor_total"] > 0
            and t["duracao_dias"] is not None
            and t["duracao_dias"] >= 0
        ],
    )
    assignments = {row[1:] for row in segments_df.collect()}
    assert len(assignments) == len({row[:3] for row in assignments})


def test_five_segments_explain_most_of_the_variance(spark, sample_dir, used_warehouse):
    rows = np.array(
        [row[1:] for row in queries.trip_spending_segments(spark, sample_dir).collect()]
    )
    points = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
    segments = rows[:, 3]
    assert set(segments) == set(range(5))
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum()
        for cluster in (points[segments == n] for n in range(5))
    )
    assert within_cluster_sse <= 0.35 * (points**2).sum()
    assert_rows_equal(
        used_warehouse.read(SEGMENT_PROFILES).select(
            "segment", "qtd_viagens", "log_per_diem", "log_fares", "log_days"
        ),
        [
            (n, (segments == n).sum(), *rows[segments == n, :3].mean(axis=0))
            for n in range(5)
        ],
    )


def test_topic_totals_match_trip_count_and_cost(spark, data_dir):
    topics = queries.trip_purpose_topics(spark, data_dir).collect()
    trips = get_reference_rows("silver_trips", data_dir)
    assert sum(topic.qtd_viagens for topic in topics) == len(trips)
    assert sum(topic.custo_total for topic in topics) == sum(
        t["valor_total"] for t in trips
    )


def test_recovers_synthetic_topics(spark, tmp_path):
    vocabularies = [
        "vacinar idosos campanha posto doses enfermagem",
        "vistoriar barragem rachadura concreto licença comporta",
        "ministrar curso alunos oficina apostila turma",
        "apurar contratos fraude corregedoria denúncia inquérito",
    ]
    rng = random.Random(5)
    trips = [
        trip(
            f"{cost}-{n}",
            motivo=f"{' de '.join(rng.sample(vocabulary.split(), 4))} (ordem {n})",
            valor_diarias=cost,
        )
        for cost, vocabulary in zip(("1000", "100", "10", "1"), vocabularies)
        for n in range(150)
    ]
    topics_df = queries.trip_purpose_topics(
        spark, write_inputs(tmp_path, raw_viagem=[*trips, trip("silent")])
    )
    topics = topics_df.orderBy("ranking").collect()
    assert [topic.custo_total for topic in topics] == [150_000, 15_000, 1500, 150, 0]
    assert [set(topic.top_terms.split(", ")) for topic in topics[:4]] == [
        set(normalize_text(v).split()) for v in vocabularies
    ]


@pytest.mark.parametrize(("subjects", "words"), [(15, 100), (40, 12)])
def test_recovers_many_topics_from_large_vocabulary(spark, tmp_path, subjects, words):
    rng = random.Random(subjects)
    vocabularies = [[random_word(rng) for _ in range(words)] for _ in range(subjects)]
    trips = [
        trip(
            f"{cost}-{n}",
            motivo=" ".join(rng.sample(vocabulary, 4)),
            valor_diarias=str(cost),
        )
        for cost, vocabulary in enumerate(vocabularies, 1)
        for n in range(150)
    ]
    topics_df = queries.trip_purpose_topics(
        spark, write_inputs(tmp_path, raw_viagem=trips)
    )
    assert_rows_equal(
        topics_df.select("qtd_viagens", "custo_medio"),
        [(150, cost + 1) for cost in range(subjects)],
    )


def test_boilerplate_purposes_form_separate_topics(spark, tmp_path):
    purposes = [
        "Vacinar idosos",
        "Vistoriar barragem rachada",
        "Ministrar curso",
        "Auditoria",
    ]
    trips = [
        trip(f"{index}-{n}", motivo=f"{text} {n}")
        for index, text in enumerate(purposes)
        for n in range(150)
    ]
    topics_df = queries.trip_purpose_topics(
        spark, write_inputs(tmp_path, raw_viagem=trips)
    )
    expected = [(", ".join(sorted(text.lower().split())), 150) for text in purposes]
    assert_rows_equal(topics_df.select("top_terms", "qtd_viagens"), expected)


def test_each_named_trip_resolves_to_one_person_with_correct_totals(spark, data_dir):
    resolved_df = queries.traveller_identity_resolution(spark, data_dir)
    named_trips = [
        t for t in get_reference_rows("silver_trips", data_dir) if t["nome_viajante"]
    ]
    assert_rows_equal(
        resolved_df.select("id_viagem", "valor_total"),
        [(t["id_viagem"], t["valor_total"]) for t in named_trips],
    )
    rows_by_person = defaultdict(list)
    for row in resolved_df.collect():
        rows_by_person[row.person_id].append(row)
    for rows in rows_by_person.values():
        assert {(r.person_trips, r.person_cost) for r in rows} == {
            (len(rows), sum(r.valor_total for r in rows))
        }


def test_identity_resolution_links_name_variants_but_not_namesakes(spark, tmp_path):
    shared_tax_id = "***.111.222-**"
    other_tax_id = "***.999.888-**"
    persons = [
        [
            *[("IARA CONCEIÇÃO VALE", shared_tax_id)] * 2,
            ("iara  conceicao vale\t", f" {shared_tax_id} "),
            ("IARA C. VALE", shared_tax_id),
            ("IARA CONCEIÇÃO VLAE", shared_tax_id),
            ("IRA CONCEIÇÃO VALE", shared_tax_id),
        ],
        [("IARA CONCEIÇÃO VALE", other_tax_id)],
        [("IARA CONCEIÇÃO VALE", None)],
        [
            ("OTO BRAGA LIMA", shared_tax_id),
            ("OTO B. LIMA", None),
            ("OTO LIMA", shared_tax_id),
        ],
        [("JOAO SILVA SANTOS", other_tax_id)],
        [("JOAO SAMPAIO SANTOS", other_tax_id)],
        [("JOAO S. SANTOS", other_tax_id)],
        [("JOAO P. SANTOS", other_tax_id)],
        [
            *[("MARTA REGINA LOPES", None)] * 2,
            ("MARTA R. LOPES", None),
            ("MARTA REGINA LOPSE", None),
        ],
        [("MARIA REGINA LOPES", None)],
    ]
    trips = [
        trip(f"{person}-{index}", nome_viajante=name, cpf_viajante=tax_id)
        for person, mentions in enumerate(persons)
        for index, (name, tax_id) in enumerate(mentions)
    ]
    resolved_df = queries.traveller_identity_resolution(
        spark, write_inputs(tmp_path, raw_viagem=trips)
    )
    assert_rows_equal(
        resolved_df.select("id_viagem", "person_id", "person_name"),
        [
            (f"{person}-{index}", f"{person}-0", mentions[0][0])
            for person, mentions in enumerate(persons)
            for index in range(len(mentions))
        ],
    )


def test_identity_resolution_precision_and_recall_with_shared_masked_tax_ids(
    spark, tmp_path
):
    rng, trips = random.Random(9), []
    given_names, surnames = (
        [random_word(rng) for _ in range(count)] for count in (15, 25)
    )
    for person in range(400):
        first, middle, last, tax_id = (
            rng.choice(given_names),
            *rng.sample(surnames, 2),
            f"***.000.{person % 60:03}-**",
        )
        full_name, misspelled_name = (
            f"{first} {middle} {last}",
            f"{first} {middle} {last[:3]}{last[4:]}",
        )
        mentions = [
            (name, tax_id)
            for name in (
                full_name,
                misspelled_name,
                f"{first} {middle[0]}. {last}",
                f"{first} {last}",
            )
        ]
        for n, (name, recorded_tax_id) in enumerate(
            [*mentions, (full_name.upper(), None)]
        ):
            body_code = str(person % 7)
            trips.append(
                trip(
                    f"{person}-{n}",
                    nome_viajante=name,
                    cpf_viajante=recorded_tax_id,
                    cod_orgao_superior=body_code,
                )
            )
    predicted_clusters = defaultdict(list)
    true_clusters = defaultdict(list)
    for row in sorted(
        queries.traveller_identity_resolution(
            spark, write_inputs(tmp_path, raw_viagem=trips)
        ).collect()
    ):
        predicted_clusters[row.person_id].append(row.id_viagem)
        true_clusters[row.id_viagem.partition("-")[0]].append(row.id_viagem)
    predicted_pairs, true_pairs = (
        {pair for ids in clusters.values() for pair in combinations(ids, 2)}
        for clusters in (predicted_clusters, true_clusters)
    )
    assert len(predicted_pairs & true_pairs) >= 0.995 * len(predicted_pairs) and len(
        predicted_pairs & true_pairs
    ) >= 0.97 * len(true_pairs)


def test_audit_queue_orders_all_trips_by_score(spark, data_dir):
    queue = queries.trip_anomaly_scores(spark, data_dir).orderBy("audit_rank").collect()
    assert {row.id_viagem for row in queue} == {
        t["id_viagem"] for t in get_reference_rows("silver_trips", data_dir)
    }
    assert [row.audit_rank for row in queue] == list(range(1, len(queue) + 1))
    assert all(
        row.anomaly_score >= next_row.anomaly_score >= 0
        for row, next_row in zip(queue, queue[1:])
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    defaults = {
        "data_inicio": "1/3/2025",
        "data_fim": "3/3/2025",
        "valor_diarias": "300",
        "valor_passagens": "200",
    }
    trip_ids = [
        *map(str, range(300)),
        "overpaid",
        "first class",
        "teleported",
        "endless",
    ]
    input_dir = write_inputs(
        tmp_path,
        raw_viagem=[
            trip(i, **defaults | ({"data_fim": "1/3/2027"} if i == "endless" else {}))
            for i in trip_ids
        ],
        raw_pagamento=[
            payment(i, "9000" if i == "overpaid" else "500") for i in trip_ids
        ],
        raw_passagem=[
            {"id_viagem": i, "valor_passagem": "8000" if i == "first class" else "200"}
            for i in trip_ids
        ],
        raw_trecho=[
            {
                "id_viagem": i,
                "sequencia_trecho": sequence,
                "origem_cidade": origin,
                "destino_cidade": destination,
            }
            for i in trip_ids
            for sequence, origin, destination in (
                "1AB",
                "2CA" if i == "teleported" else "2BA",
            )
        ],
    )
    assert_rows_equal(
        queries.trip_anomaly_scores(spark, input_dir)
        .filter("audit_rank <= 5")
        .select("id_viagem", "reasons"),
        [
            ("first class", "tickets_above_stated_fares, fare_per_ticket"),
            ("overpaid", "paid_above_cost"),
            ("teleported", "breaks_in_route"),
            ("endless", "duration"),
            ("0", ""),
        ],
    )
