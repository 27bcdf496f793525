"""End-to-end pipelines run by a scheduler: deal onboarding, vault builds and CDC processing."""
