SELECT * FROM ${detected:readings}
