"""Document quality scoring: ``classifier`` scores the text, and ``sites`` adds host and path reputation."""
