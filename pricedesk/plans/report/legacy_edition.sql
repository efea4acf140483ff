SELECT false AS basic, true AS legacy
