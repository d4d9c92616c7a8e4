"""DataFrame -> DataFrame operators over bar tables. None of them runs an action."""
