"""DataFrame-to-DataFrame operators. Each one is a pure function of its input
frames and parameters, so Catalyst sees and optimises the whole chain."""
