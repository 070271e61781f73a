"""Models trained on historical delays. Each job saves its model for later scoring."""
