"""Sources: message topics, endpoint manifests and REST responses."""
