"""Call log jobs: outcome classification, per-lead summaries and agent performance."""
