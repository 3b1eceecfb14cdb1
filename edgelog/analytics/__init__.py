"""Traffic, reliability, audience, content and security analyses of the warehouse."""
