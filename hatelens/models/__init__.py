"""MLlib pipelines that rate comments per target."""
