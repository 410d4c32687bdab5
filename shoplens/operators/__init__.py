"""DataFrame-to-DataFrame building blocks of the shop metrics, rules and loaders."""
