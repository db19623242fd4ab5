"""DataFrame-to-DataFrame operators: staging, marts, analytics, quality,
reconciliation and noise injection. None of them runs an action."""
