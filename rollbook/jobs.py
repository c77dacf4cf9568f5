"""Registry of jobs over table directories and live views over topics, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from rollbook.plans.estimates import prefilter, sampling, sketches
from rollbook.plans.identity import clusters, history, merging, spelling
from rollbook.plans.ingest import (
    backfill,
    dumps,
    envelopes,
    inferred,
    legacy,
    producer,
    upserts,
)
from rollbook.plans.models import anomalies, duplicates, nationality, segments, volume
from rollbook.plans.privacy import (
    access,
    ages,
    anonymity,
    consent,
    erasure,
    exposure,
    hashes,
    minimisation,
)
from rollbook.plans.quality import consistency, drift, fields, rejections, topic, upkeep
from rollbook.plans.reports import (
    audience,
    dashboard,
    demographics,
    incremental,
    retention,
    weighting,
)
from rollbook.streaming import (
    end_to_end,
    erasure_alerts,
    ingest,
    live_reports,
    people,
    resends,
    traffic,
)

JOBS = {
    job.__name__: job
    for job in (
        end_to_end.responses_to_dashboard,
        erasure_alerts.stream_messages_after_erasure,
        ingest.ingest_profile_stream,
        ingest.ingest_analytics_stream,
        ingest.ingest_all_results,
        live_reports.live_nationality_gender_counts,
        live_reports.live_average_age_summary,
        live_reports.live_email_domain_shares,
        people.live_people_counts,
        people.stream_profile_sessions,
        people.stream_new_profiles,
        resends.stream_drop_resent_messages,
        traffic.stream_hourly_arrivals,
        traffic.stream_sliding_reject_rate,
        backfill.backfill_clean_profiles,
        dumps.infer_collection_schema,
        dumps.load_collection_dump,
        inferred.snapshot_inferred_collection,
        legacy.upgrade_legacy_messages,
        envelopes.decode_topic_schemaless,
        envelopes.parse_all_envelope_profiles,
        envelopes.flatten_api_profiles,
        producer.publish_api_responses,
        upserts.upsert_into_stored_profiles,
        upserts.uuid_checked_upsert,
        audience.export_gender_segments,
        audience.top_domains_per_nationality,
        audience.audience_drift,
        dashboard.refresh_dashboard,
        dashboard.nationality_gender_counts,
        dashboard.average_age_summary,
        dashboard.email_domain_shares,
        demographics.age_pyramid,
        demographics.demographic_cube,
        demographics.age_statistics_by_nationality,
        demographics.registration_cohorts,
        incremental.incremental_report_update,
        retention.weekly_return_rates,
        weighting.rake_document_weights,
        consistency.reconcile_stores,
        consistency.diff_store_against_topic,
        drift.payload_schema_drift,
        fields.field_completeness,
        fields.supplied_age_mismatch,
        rejections.quarantine_rejected_messages,
        rejections.daily_ingest_funnel,
        topic.topic_partition_audit,
        topic.feed_outages,
        upkeep.refresh_stored_ages,
        upkeep.dedupe_analytics_docs,
        access.subject_access_export,
        ages.calendar_age_gate,
        ages.minors_at_registration,
        anonymity.document_linkage_risk,
        anonymity.k_anonymous_release,
        consent.newsletter_consent_register,
        erasure.erase_requested_profiles,
        erasure.erase_linked_documents,
        exposure.exposed_secret_inventory,
        hashes.protect_sensitive_fields,
        hashes.verify_phone_claims,
        hashes.repair_stored_hashes,
        minimisation.expire_old_documents,
        minimisation.redact_topic_to_allow_list,
        clusters.identity_clusters,
        history.profile_version_history,
        merging.merge_confirmed_duplicates,
        spelling.similar_name_pairs,
        spelling.domain_typo_roots,
        prefilter.known_id_prefilter,
        sampling.stratified_document_sample,
        sketches.approx_people_per_nationality,
        sketches.approx_rolling_weekly_people,
        sketches.approx_tenure_quantiles,
        sketches.approx_frequent_profile_ids,
        anomalies.flag_unusual_profiles,
        duplicates.score_duplicate_pairs,
        nationality.predict_missing_nationality,
        segments.demographic_segments,
        volume.forecast_hourly_volume,
    )
}

LIVE_VIEWS = {
    "nationality-gender": live_reports.nationality_gender_job,
    "average-age": live_reports.average_age_job,
    "domain-shares": live_reports.domain_shares_job,
    "people": people.people_counts_job,
    "new-profiles": people.new_profiles_job,
    "sessions": people.sessions_job,
    "hourly-arrivals": traffic.hourly_arrivals_job,
    "reject-rate": traffic.reject_rate_job,
    "drop-resent": resends.drop_resent_job,
    "erasure-alerts": erasure_alerts.erasure_alerts_job,
}


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return job.__doc__.splitlines()[0]
