"""Load pipeline: conform the valuations, clean the statistics, then select and publish the cohort."""
