"""Expected job results, derived from the requirements in plain Python without SQL or Spark.

Each reference implementation is named after its job. It takes a function that returns a table's rows
and yields the expected rows as tuples in the job's column order.
"""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, pairwise, product

import numpy as np

from rollbook.schemas import DECLARED_LEAVES
from tests.support.by_hand import (
    TODAY,
    accepted_records,
    day,
    get_nested,
    first,
    flat,
    group_rows,
    get_typed_leaf,
    parse_payload,
    get_results,
)


def normalize_text(text):
    return text and text.strip(" ").lower()


def to_age_band(age):
    return None if age is None else age // 10 * 10


def mean_age(rows):
    ages = [row["age"] for row in rows if row["age"] is not None]
    return int(statistics.mean(ages)) if ages else None


def adult_on(born):
    return date(born.year + 18, born.month, 1) + timedelta(born.day - 1)


def group_by_non_null_keys(rows, *keys):
    return group_rows(
        [row for row in rows if all(row[key] is not None for key in keys)], *keys
    )


def get_latest_records(read_table):
    return {row["id"]: row for row in accepted_records(read_table("profile_messages"))}


def first_profiles(read_table):
    profiles = (
        first(parse_payload(row["msg_value"])) for row in read_table("profile_messages")
    )
    return [profile for profile in profiles if profile is not None]


def all_profiles(read_table):
    """Return (time, partition, offset, position, profile) for all message profiles, oldest first."""
    entries = [
        (row["msg_time"], row["msg_partition"], row["msg_offset"], position, profile)
        for row in read_table("profile_messages")
        for position, profile in enumerate(get_results(parse_payload(row["msg_value"])))
        if isinstance(profile, dict)
    ]
    return sorted(entries, key=lambda entry: entry[:4])


def get_erasure_ids(read_table):
    requests = [
        row
        for row in read_table("privacy_requests")
        if (row["kind"] or "").lower() == "erase"
    ]
    return {normalize_text(row["profile_id"]) for row in requests} - {None}


def parse_dump_documents(read_table):
    parsed_lines = {
        row["line_id"]: parse_payload((row["doc_json"] or "").encode())
        for row in read_table("collection_dump")
    }
    return {
        line_id: document
        for line_id, document in parsed_lines.items()
        if isinstance(document, dict)
    }


def merge_overlapping_sets(sets):
    """Merge overlapping sets and map each member to its connected component."""
    components = {}
    for members in sets:
        merged = set(members).union(*(components.get(member, ()) for member in members))
        components.update(dict.fromkeys(merged, merged))
    return components


def nationality_gender_counts(read_table):
    groups = group_by_non_null_keys(
        read_table("analytics_docs"), "nationality", "gender"
    )
    for position, key in enumerate(sorted(groups), 1):
        yield *key, len(groups[key]), position


def email_domain_shares(read_table):
    counts = Counter(row["email_domaine"] for row in read_table("analytics_docs"))
    del counts[None]
    for rank, domain in enumerate(
        sorted(counts, key=lambda key: (-counts[key], key)), 1
    ):
        yield domain, counts[domain], counts[domain] / counts.total(), rank


def parse_all_envelope_profiles(read_table):
    return {
        (*record_key, *(get_typed_leaf(profile, path) for path in DECLARED_LEAVES))
        for _, *record_key, profile in all_profiles(read_table)
    }


def flatten_api_profiles(read_table):
    for row in read_table("api_responses"):
        yield row["response_id"], *flat(first(row["body"])).values()


def infer_collection_schema(read_table):
    type_names = {
        int: "integer",
        float: "double",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    documents = parse_dump_documents(read_table).values()
    for field in set().union(*documents):
        values = [document[field] for document in documents if field in document]
        field_types = {type_names[type(value)] for value in values if value is not None}
        field_types -= {"integer"} if "double" in field_types else set()
        yield (
            field,
            len(values),
            len(values) - values.count(None),
            "mixed" if len(field_types) > 1 else min(field_types, default="null"),
        )


def daily_ingest_funnel(read_table):
    seen_ids = set()
    messages = [
        row | {"day": row["msg_time"].date()} for row in read_table("profile_messages")
    ]
    for msg_date, rows in sorted(group_rows(messages, "day").items()):
        payloads = [row["msg_value"] for row in rows if row["msg_value"]]
        profiles = [
            flat(profile)
            for payload in payloads
            if (profile := first(parse_payload(payload))) is not None
        ]
        with_id = [row for row in profiles if row["id"] is not None]
        with_age = [row for row in with_id if row["age"] is not None]
        ids = [row["id"] for row in with_age if row["age"] >= 18]
        yield msg_date, *map(
            len,
            (
                rows,
                payloads,
                profiles,
                with_id,
                with_age,
                ids,
                set(ids),
                set(ids) - seen_ids,
            ),
        )
        seen_ids.update(ids)


def calendar_age_gate(read_table):
    for id_, row in get_latest_records(read_table).items():
        birth_date = day(row["birthday"])
        calendar_age = (
            TODAY.year
            - birth_date.year
            - ((birth_date.month, birth_date.day) > (TODAY.month, TODAY.day))
        )
        yield id_, birth_date, row["age"], calendar_age, adult_on(
            birth_date
        ), calendar_age >= 18


def field_completeness(read_table):
    profiles = first_profiles(read_table)
    for path in DECLARED_LEAVES:
        values = [
            str(value)
            for profile in profiles
            if (value := get_typed_leaf(profile, path)) is not None
        ]
        blank_count = sum(not value.strip(" ") for value in values)
        yield path, len(profiles), len(profiles) - len(values), blank_count, len(
            set(values)
        )


def supplied_age_mismatch(read_table):
    groups = defaultdict(list)
    for profile in first_profiles(read_table):
        supplied_age = get_typed_leaf(profile, "dob.age")
        row = flat(profile)
        if None not in (supplied_age, row["age"]):
            groups[supplied_age - row["age"]].append(
                (row["id"], (supplied_age >= 18) != (row["age"] >= 18))
            )
    for difference, rows in groups.items():
        ids, adult_status_mismatches = zip(*rows)
        yield difference, len(rows), len(set(ids) - {None}), sum(
            adult_status_mismatches
        )


def topic_partition_audit(read_table):
    for partition, rows in group_rows(
        read_table("profile_messages"), "msg_partition"
    ).items():
        offsets, times = zip(
            *sorted({(row["msg_offset"], row["msg_time"]) for row in rows})
        )
        gaps = [current - previous - 1 for previous, current in pairwise(offsets)]
        delays_ms = [
            (max_time - time) // timedelta(milliseconds=1)
            for max_time, time in zip(accumulate(times, max), times)
            if max_time > time
        ]
        offset_stats = len(rows), len(offsets), offsets[0], offsets[-1]
        yield (
            partition,
            *offset_stats,
            sum(gaps),
            max(gaps, default=0),
            len(delays_ms),
            max(delays_ms, default=0),
        )


def feed_outages(read_table):
    for start, end in pairwise(
        sorted({row["msg_time"] for row in read_table("profile_messages")})
    ):
        if end - start > timedelta(minutes=30):
            yield start, end, (end - start).total_seconds()


def incremental_report_update(read_table):
    documents = read_table("analytics_docs") + accepted_records(
        read_table("profile_messages")
    )
    for key, rows in group_by_non_null_keys(documents, "nationality", "gender").items():
        yield *key, len(rows), sum("msg_time" in row for row in rows), mean_age(rows)


def reconcile_stores(read_table):
    combined_rows = read_table("stored_profiles") + read_table("analytics_docs")
    for key, rows in group_rows(combined_rows, "nationality", "gender").items():
        profile_times, document_times = (
            [row["inscription"] for row in rows if id_column in row]
            for id_column in ("id", "object_id")
        )
        matched_times = set(profile_times) & set(document_times) - {None}
        unmatched = [
            sum(time not in matched_times for time in times)
            for times in (profile_times, document_times)
        ]
        yield *key, len(profile_times), len(document_times), *unmatched, (
            len(document_times) / len(profile_times) if profile_times else None
        )


def diff_store_against_topic(read_table):
    stored_by_id = {row["id"]: row for row in read_table("stored_profiles")}
    compared_columns = "birthday email_domaine fullname gender inscription nationality username".split()
    for id_, row in get_latest_records(read_table).items():
        changed_columns = ",".join(
            name
            for name in compared_columns
            if stored_by_id.get(id_, row)[name] != row[name]
        )
        yield (
            id_,
            (
                "missing"
                if id_ not in stored_by_id
                else "stale" if changed_columns else "current"
            ),
            changed_columns or None,
        )


def identity_clusters(read_table):
    ids_by_match_key = defaultdict(set)
    for row in accepted_records(read_table("profile_messages")):
        email = normalize_text(
            get_typed_leaf(first(parse_payload(row["msg_value"])), "email") or ""
        )
        phone_digits = re.sub("[^0-9]", "", row["phone"] or "")
        for match_key in filter(
            None,
            [
                (row["id"],),
                "@" in email and email,
                phone_digits.strip("0") and phone_digits,
            ],
        ):
            ids_by_match_key[match_key].add(row["id"])
    for id_, cluster in merge_overlapping_sets(ids_by_match_key.values()).items():
        yield id_, min(cluster), len(cluster)


def document_linkage_risk(read_table):
    def get_quasi_identifiers(row, length):
        return (
            row["gender"],
            row["nationality"],
            row["email_domaine"],
            row["inscription"] and row["inscription"][:length],
        )

    counts = {
        length: Counter(
            get_quasi_identifiers(row, length) for row in read_table("stored_profiles")
        )
        for length in (None, 4)
    }
    for row in read_table("analytics_docs"):
        exact_matches, year_matches = (
            counts[length][get_quasi_identifiers(row, length)] for length in counts
        )
        yield row["object_id"], exact_matches, year_matches, exact_matches == 1


def minors_at_registration(read_table):
    for row in read_table("stored_profiles"):
        birth_date = day(row["birthday"])
        registration_date = day(row["inscription"])
        if (
            birth_date
            and registration_date
            and registration_date < adult_on(birth_date)
        ):
            yield row["id"], row["nationality"], registration_date, adult_on(
                birth_date
            ), (adult_on(birth_date) - registration_date).days


def demographic_cube(read_table):
    groups = defaultdict(list)
    for row in read_table("analytics_docs"):
        dimension_values = [
            (value, None)
            for value in (row["nationality"], row["gender"], to_age_band(row["age"]))
        ]
        for grouping_id, key in enumerate(product(*dimension_values)):
            groups[(grouping_id, *key)].append(row)
    for key, rows in groups.items():
        yield *key, len(rows), mean_age(rows), len(
            {row["email_domaine"] for row in rows} - {None}
        )


def age_statistics_by_nationality(read_table):
    for key, rows in group_by_non_null_keys(
        read_table("analytics_docs"), "nationality", "gender"
    ).items():
        if ages := [row["age"] for row in rows if row["age"] is not None]:
            stddev = statistics.stdev(ages) if len(ages) > 1 else None
            yield *key, len(ages), min(ages), max(ages), statistics.fmean(
                ages
            ), stddev, *np.quantile(ages, [0.25, 0.5, 0.75])


def registration_cohorts(read_table):
    profiles_with_month = [
        row | {"month": registration_date.replace(day=1)}
        for row in read_table("stored_profiles")
        if (registration_date := day(row["inscription"]))
    ]
    for nationality, profiles in group_by_non_null_keys(
        profiles_with_month, "nationality"
    ).items():
        cohorts = group_rows(profiles, "month")
        for month, rows in cohorts.items():
            prior_year_count = len(cohorts.get(month.replace(year=month.year - 1), ()))
            yield nationality, month, len(rows), sum(
                row["month"] <= month for row in profiles
            ), prior_year_count, mean_age(rows)


def top_domains_per_nationality(read_table):
    for nationality, rows in group_by_non_null_keys(
        read_table("analytics_docs"), "nationality"
    ).items():
        counts = Counter(
            filter(None, (normalize_text(row["email_domaine"]) for row in rows))
        )
        ranked_domains = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
        if ranked_domains[5:]:
            ranked_domains[5:] = [(None, sum(count for _, count in ranked_domains[5:]))]
        for rank, (domain, count) in enumerate(ranked_domains, 1):
            yield nationality, rank, domain, count, count / counts.total()


def audience_drift(read_table):
    datasets = read_table("analytics_docs"), accepted_records(
        read_table("profile_messages")
    )
    for dimension in ("nationality", "gender", "age_band"):
        old, new = (
            Counter(row.get(dimension, to_age_band(row["age"])) for row in rows)
            for rows in datasets
        )
        del old[None], new[None]
        for category in {*old, *new}:
            old_share, new_share = (
                counts[category] / counts.total() if counts else None
                for counts in (old, new)
            )
            lift = (
                new_share / old_share if old_share and new_share is not None else None
            )
            yield dimension, str(category), old[category], new[
                category
            ], old_share, new_share, lift


def newsletter_consent_register(read_table):
    consent_history = defaultdict(list)
    erasure_ids = get_erasure_ids(read_table)
    for time, *_, profile in all_profiles(read_table):
        if (consent := get_typed_leaf(profile, "consent.newsletter")) in (
            "true",
            "false",
        ):
            consent_history[get_typed_leaf(profile, "login.uuid")].append(
                (consent, get_typed_leaf(profile, "consent.terms"), time)
            )
    for id_ in get_latest_records(read_table):
        consent, terms, time = (
            consent_history[id_][-1] if consent_history[id_] else (None, None, None)
        )
        opt_out_status = (
            "withdrawn"
            if any(event[0] == "true" for event in consent_history[id_])
            else "refused"
        )
        status = {None: "unknown", "true": "given", "false": opt_out_status}[consent]
        yield id_, status, terms, time, normalize_text(
            id_
        ) in erasure_ids, consent == "true" and normalize_text(id_) not in erasure_ids


def exposed_secret_inventory(read_table):
    secret_paths = [
        ["login.password", "password"],
        ["login.md5", "login.sha1", "login.sha256"],
        ["id.value"],
        ["location.coordinates.latitude", "location.coordinates.longitude"],
    ]
    id_types = {
        "login.uuid": "id",
        "email": "email",
        "login.username": "username",
        "username": "username",
    }
    exposures_by_account = defaultdict(list)
    for time, partition, offset, _, profile in all_profiles(read_table):
        identifiers = [
            (identifier, id_type)
            for path, id_type in id_types.items()
            if normalize_text(identifier := get_typed_leaf(profile, path))
        ]
        flags = [
            any(get_nested(profile, path) is not None for path in paths)
            for paths in secret_paths
        ]
        if any(flags):
            exposures_by_account[
                identifiers[0] if identifiers else (None, None)
            ].append((flags, (partition, offset), time))
    for identifier, exposures in exposures_by_account.items():
        flags, partition_offsets, times = zip(*exposures)
        yield *identifier, *map(any, zip(*flags)), len(set(partition_offsets)), min(
            times
        ), max(times)


def erase_linked_documents(read_table):
    erasure_ids = get_erasure_ids(read_table)
    profiles_by_join_key = group_rows(
        [
            row
            for row in read_table("stored_profiles")
            if row["inscription"] is not None
        ],
        "inscription",
        "gender",
        "nationality",
    )
    for nationality, rows in group_rows(
        read_table("analytics_docs"), "nationality"
    ).items():
        erasure_flags = [
            {
                normalize_text(profile["id"]) in erasure_ids
                for profile in profiles_by_join_key.get(
                    (row["inscription"], row["gender"], nationality), ()
                )
            }
            for row in rows
        ]
        yield nationality, len(rows), erasure_flags.count({True}), erasure_flags.count(
            {True, False}
        )


def weekly_return_rates(read_table):
    counts = Counter()
    for rows in group_rows(
        accepted_records(read_table("profile_messages")), "id"
    ).values():
        active_weeks = {
            row["msg_time"].date() - timedelta(row["msg_time"].weekday())
            for row in rows
        }
        counts.update(
            (min(active_weeks), (week_start - min(active_weeks)).days // 7)
            for week_start in active_weeks
        )
    for (week_start, week_offset), active_count in counts.items():
        yield week_start, week_offset, active_count, active_count / counts[
            week_start, 0
        ]


def merge_confirmed_duplicates(read_table):
    stored_by_id = {row["id"]: row for row in read_table("stored_profiles")}
    pairs_by_label = defaultdict(list)
    for pair in read_table("reviewed_pairs"):
        if len(pair_ids := {pair["id_a"], pair["id_b"]} & stored_by_id.keys()) == 2:
            pairs_by_label[pair["same_person"]].append(pair_ids)
    clusters = merge_overlapping_sets(pairs_by_label[True])
    for id_ in stored_by_id:
        cluster = clusters.get(id_, {id_})
        status = (
            "disputed"
            if any(pair_ids <= cluster for pair_ids in pairs_by_label[False])
            else "merged" if id_ in clusters else "single"
        )
        members = [
            stored_by_id[member_id]
            for member_id in (cluster if status == "merged" else [id_])
        ]
        members.sort(key=lambda row: (day(row["inscription"]) or date.max, row["id"]))
        survivor_id, *values = (
            next((row[column] for row in members if row[column] is not None), None)
            for column in flat(None)
        )
        if survivor_id == id_:
            yield id_, status, len(members), *values
