"""Default keys, cities, colors and names used as parameters of the standard reports."""

SUPPLIER = "S1"
PART = "P1"
OTHER_PART = "P2"
PROJECT = "J1"
OTHER_PROJECT = "J2"

RED = "红"
BLUE = "蓝"
TIANJIN = "天津"
SHANGHAI = "上海"
PROJECT_NAME = "三建"
