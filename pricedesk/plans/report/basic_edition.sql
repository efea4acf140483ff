SELECT true AS basic, false AS legacy
