"""DataFrame -> DataFrame operators of the frame, feature, model and report flows."""
