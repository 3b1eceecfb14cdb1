"""Names and drop-list status of client networks (autonomous systems)."""
